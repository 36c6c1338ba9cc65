-- Daily calls at port 16 from its first to its last day (gaps are 0) and
-- the mean over each day and up to nine days before it.
WITH c AS (
    SELECT MMSI, CASE WHEN regexp_full_match(trim(TIMESTAMPUTC_PORTCALL), '[0-9]+')
                      THEN make_timestamp(CAST(trim(TIMESTAMPUTC_PORTCALL) AS BIGINT) * 1000)
                      ELSE TRY_CAST(replace(trim(TIMESTAMPUTC_PORTCALL), 'T', ' ') AS TIMESTAMP) END AS t
    FROM call_records WHERE port_id = 16
),
d AS (SELECT CAST(t AS DATE) AS day, count(MMSI) AS n FROM c WHERE t IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT s.day, coalesce(d.n, 0) AS n FROM s LEFT JOIN d USING (day))
SELECT day AS TIMESTAMPUTC_PORTCALL, n AS vessel_count,
       avg(n) OVER (ORDER BY day ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS moving_vessel_count
FROM f
