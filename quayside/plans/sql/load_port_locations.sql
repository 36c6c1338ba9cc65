-- Named port points with their cell on the 0.001-degree grid (from values
-- rounded to micro-degrees), null outside the grid or without a coordinate.
WITH p AS (
    SELECT name, longitude, latitude,
           CAST(round(longitude * 1e6) AS BIGINT) + 180000000 AS lon_u,
           CAST(round(latitude * 1e6) AS BIGINT) + 90000000 AS lat_u
    FROM port_locations
)
SELECT name, longitude, latitude,
       CASE WHEN lon_u >= 0 AND lon_u < 360000000 AND lat_u >= 0 AND lat_u < 180000000
            THEN (lat_u // 1000) * 360000 + lon_u // 1000 END AS h3_cell
FROM p
