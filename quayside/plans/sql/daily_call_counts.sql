-- Calls and distinct vessels per port and UTC day of the logged call time
-- (all digits: epoch milliseconds; else an ISO date-time read as UTC).
WITH c AS (
    SELECT *, CASE WHEN regexp_full_match(trim(TIMESTAMPUTC_PORTCALL), '[0-9]+')
                   THEN make_timestamp(CAST(trim(TIMESTAMPUTC_PORTCALL) AS BIGINT) * 1000)
                   ELSE TRY_CAST(replace(trim(TIMESTAMPUTC_PORTCALL), 'T', ' ') AS TIMESTAMP) END AS t
    FROM call_records
)
SELECT port_id, CAST(t AS DATE) AS day, count(*) AS calls, count(DISTINCT MMSI) AS vessels
FROM c WHERE t IS NOT NULL
GROUP BY ALL
