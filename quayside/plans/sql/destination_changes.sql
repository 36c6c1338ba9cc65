-- Changes of cleaned destination (blanks and leading '>' stripped, upper
-- case, empty as null) between a vessel's consecutive reports that have one.
WITH d AS (SELECT DISTINCT * FROM ais_reports),
c AS (
    SELECT MMSI, TIMESTAMPUTC, LONGITUDE, LATITUDE,
           nullif(upper(regexp_replace(regexp_replace(DESTINATION, '^[\s>]+', ''), '\s+$', '')), '') AS dest
    FROM d
),
s AS (
    SELECT *, lag(dest) OVER (PARTITION BY MMSI ORDER BY TIMESTAMPUTC, LONGITUDE, LATITUDE) AS prev
    FROM c WHERE dest IS NOT NULL
)
SELECT MMSI, TIMESTAMPUTC, prev AS from_destination, dest AS to_destination
FROM s WHERE prev IS NOT NULL AND prev <> dest
