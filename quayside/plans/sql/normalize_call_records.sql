-- Call records with a parsed call time (all digits: epoch milliseconds;
-- else an ISO date-time), exact repeats once, and whether the previous
-- port is the same port.
WITH c AS (
    SELECT DISTINCT MMSI, LONGITUDE, LATITUDE, SHIPANDCARGOTYPECODE,
           CASE WHEN regexp_full_match(trim(TIMESTAMPUTC_PORTCALL), '[0-9]+')
                THEN make_timestamp(CAST(trim(TIMESTAMPUTC_PORTCALL) AS BIGINT) * 1000)
                WHEN regexp_full_match(trim(TIMESTAMPUTC_PORTCALL), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                THEN TRY_CAST(replace(trim(TIMESTAMPUTC_PORTCALL), 'T', ' ') AS TIMESTAMP) END AS TIMESTAMPUTC_PORTCALL,
           port_id, prev_port_id
    FROM call_records
)
SELECT *, CASE WHEN prev_port_id IS NOT NULL THEN prev_port_id = port_id END AS is_same_port
FROM c WHERE TIMESTAMPUTC_PORTCALL IS NOT NULL
