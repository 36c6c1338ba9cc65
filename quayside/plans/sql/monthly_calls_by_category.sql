-- Calls and distinct vessels per port, calendar month and ship category.
WITH c AS (
    SELECT *, CASE WHEN regexp_full_match(trim(TIMESTAMPUTC_PORTCALL), '[0-9]+')
                   THEN make_timestamp(CAST(trim(TIMESTAMPUTC_PORTCALL) AS BIGINT) * 1000)
                   ELSE TRY_CAST(replace(trim(TIMESTAMPUTC_PORTCALL), 'T', ' ') AS TIMESTAMP) END AS t
    FROM call_records
)
SELECT port_id, CAST(date_trunc('month', t) AS DATE) AS month,
       CASE WHEN SHIPANDCARGOTYPECODE BETWEEN 20 AND 29 THEN 'Wing in ground (WIG)'
            WHEN SHIPANDCARGOTYPECODE = 30 THEN 'Fishing'
            WHEN SHIPANDCARGOTYPECODE BETWEEN 31 AND 32 THEN 'Towing'
            WHEN SHIPANDCARGOTYPECODE BETWEEN 40 AND 49 THEN 'High speed craft'
            WHEN SHIPANDCARGOTYPECODE = 52 THEN 'Tug'
            WHEN SHIPANDCARGOTYPECODE BETWEEN 60 AND 69 THEN 'Passenger'
            WHEN SHIPANDCARGOTYPECODE BETWEEN 70 AND 79 THEN 'Cargo'
            WHEN SHIPANDCARGOTYPECODE BETWEEN 80 AND 89 THEN 'Tanker'
            ELSE 'Other' END AS label,
       count(*) AS calls, count(DISTINCT MMSI) AS vessels
FROM c WHERE t IS NOT NULL
GROUP BY ALL
