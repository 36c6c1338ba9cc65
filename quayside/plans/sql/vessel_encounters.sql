-- Runs of at least four half-hour slots in which two vessels away from berths
-- are at most 500 m apart (WGS84, Lambert's formula).
WITH place AS (
    SELECT MMSI, epoch_us(TIMESTAMPUTC) // 1800000000 AS slot, LONGITUDE AS x, LATITUDE AS y,
           atan((1 - 1 / 298.257223563) * tan(radians(LATITUDE))) AS b
    FROM ais_reports WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY MMSI, slot ORDER BY TIMESTAMPUTC, LONGITUDE, LATITUDE) = 1
),
rings AS (
    SELECT id, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM port_polygons WHERE NOT is_anchorage)
),
edges AS (
    SELECT id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT id, ring, unnest(range(1, len(ring))) AS i FROM rings)
),
berthed AS (
    SELECT DISTINCT MMSI, slot FROM (
        SELECT p.MMSI, p.slot, e.id FROM place p JOIN edges e
          ON (e.y1 > p.y) <> (e.y2 > p.y) AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
        GROUP BY ALL HAVING count(*) % 2 = 1)
),
free AS (SELECT * FROM place ANTI JOIN berthed USING (MMSI, slot)),
pairs AS (
    SELECT a.MMSI AS MMSI_1, b.MMSI AS MMSI_2, slot, a.b AS b1, b.b AS b2,
           2 * asin(sqrt(least(1.0, power(sin((b.b - a.b) / 2), 2) + cos(a.b) * cos(b.b) * power(sin(radians(b.x - a.x) / 2), 2)))) AS sigma
    FROM free a JOIN free b USING (slot) WHERE a.MMSI < b.MMSI
),
met AS (
    SELECT *, CASE WHEN sigma > 0 THEN 6378137.0 * (sigma - (1 / 298.257223563) / 2 * (
               (sigma - sin(sigma)) * power(sin((b1 + b2) / 2), 2) * power(cos((b2 - b1) / 2), 2) / power(cos(sigma / 2), 2)
             + (sigma + sin(sigma)) * power(cos((b1 + b2) / 2), 2) * power(sin((b2 - b1) / 2), 2) / power(sin(sigma / 2), 2)))
           ELSE 0.0 END AS m
    FROM pairs
),
runs AS (SELECT *, slot - row_number() OVER (PARTITION BY MMSI_1, MMSI_2 ORDER BY slot) AS run FROM met WHERE m <= 500)
SELECT MMSI_1, MMSI_2, make_timestamp(min(slot) * 1800000000) AS first_slot, count(*) AS slots, min(m) AS min_distance_m
FROM runs GROUP BY MMSI_1, MMSI_2, run HAVING count(*) >= 4
