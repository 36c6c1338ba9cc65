-- Hours per map cell: for every cell of a leg's bounding box, the time between
-- entering its row and column and leaving either.
WITH r AS (SELECT * FROM ais_reports WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
legs AS (
    SELECT TIMESTAMPUTC AS t2, (LATITUDE + 90) * 100 AS y2, (LONGITUDE + 180) * 100 AS x2, lag(TIMESTAMPUTC) OVER o AS t1,
           (lag(LATITUDE) OVER o + 90) * 100 AS y1, (lag(LONGITUDE) OVER o + 180) * 100 AS x1, lag(SHIPANDCARGOTYPECODE) OVER o AS code,
           abs(LATITUDE - lag(LATITUDE) OVER o) <= 1 AND abs(LONGITUDE - lag(LONGITUDE) OVER o) <= 1 AS near
    FROM r WINDOW o AS (PARTITION BY MMSI ORDER BY TIMESTAMPUTC, LONGITUDE, LATITUDE, SHIPANDCARGOTYPECODE NULLS FIRST)
),
cells AS (
    SELECT *, unnest(range(CAST(floor(least(x1, x2)) AS BIGINT), CAST(floor(greatest(x1, x2)) AS BIGINT) + 1)) AS col
    FROM (
        SELECT *, (epoch_us(t2) - epoch_us(t1)) / 3600000000.0 AS h,
               unnest(range(CAST(floor(least(y1, y2)) AS BIGINT), CAST(floor(greatest(y1, y2)) AS BIGINT) + 1)) AS row
        FROM legs WHERE near AND epoch_us(t2) - epoch_us(t1) BETWEEN 0 AND 7200000000
    )
),
inside AS (
    SELECT *,
           greatest(0, CASE WHEN y1 <> y2 THEN least((row - y1) / (y2 - y1), (row + 1 - y1) / (y2 - y1)) ELSE 0 END,
                       CASE WHEN x1 <> x2 THEN least((col - x1) / (x2 - x1), (col + 1 - x1) / (x2 - x1)) ELSE 0 END) AS enter,
           least(1, CASE WHEN y1 <> y2 THEN greatest((row - y1) / (y2 - y1), (row + 1 - y1) / (y2 - y1)) ELSE 1 END,
                    CASE WHEN x1 <> x2 THEN greatest((col - x1) / (x2 - x1), (col + 1 - x1) / (x2 - x1)) ELSE 1 END) AS leave
    FROM cells
)
SELECT CAST(date_trunc('month', t1) AS DATE) AS month,
       CASE WHEN code BETWEEN 20 AND 29 THEN 'Wing in ground (WIG)' WHEN code = 30 THEN 'Fishing' WHEN code BETWEEN 31 AND 32 THEN 'Towing'
            WHEN code BETWEEN 40 AND 49 THEN 'High speed craft' WHEN code = 52 THEN 'Tug' WHEN code BETWEEN 60 AND 69 THEN 'Passenger'
            WHEN code BETWEEN 70 AND 79 THEN 'Cargo' WHEN code BETWEEN 80 AND 89 THEN 'Tanker' ELSE 'Other' END AS category,
       row, col, sum((leave - enter) * h) AS hours
FROM inside WHERE leave > enter GROUP BY ALL HAVING sum((leave - enter) * h) > 0
