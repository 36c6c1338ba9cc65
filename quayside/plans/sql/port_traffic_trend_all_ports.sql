-- Daily calls per port from its first to its last day (gaps are 0) and the
-- mean over each day and up to nine days before it.
WITH c AS (
    SELECT port_id, MMSI, CASE WHEN regexp_full_match(trim(TIMESTAMPUTC_PORTCALL), '[0-9]+')
                      THEN make_timestamp(CAST(trim(TIMESTAMPUTC_PORTCALL) AS BIGINT) * 1000)
                      ELSE TRY_CAST(replace(trim(TIMESTAMPUTC_PORTCALL), 'T', ' ') AS TIMESTAMP) END AS t
    FROM call_records
),
d AS (SELECT port_id, CAST(t AS DATE) AS day, count(MMSI) AS n FROM c WHERE t IS NOT NULL GROUP BY 1, 2),
b AS (SELECT port_id, min(day) AS d0, max(day) AS d1 FROM d GROUP BY 1),
s AS (SELECT port_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
f AS (SELECT s.port_id, s.day, coalesce(d.n, 0) AS n FROM s LEFT JOIN d USING (port_id, day))
SELECT port_id, day, n AS vessel_count,
       avg(n) OVER (PARTITION BY port_id ORDER BY day ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS moving_vessel_count
FROM f
