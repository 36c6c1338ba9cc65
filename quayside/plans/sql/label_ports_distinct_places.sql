-- Per port the ten nearest distinct port-index places and cities within
-- 15 km (WGS84, smallest over the five outline samples and, for a city
-- name, over its points), among places near some port.
WITH o AS (
    SELECT id, geometry.parts[1][1] AS ring0 FROM port_polygons
    WHERE len(geometry.parts) > 0 AND len(geometry.parts[1]) > 0 AND len(geometry.parts[1][1]) > 0
),
c AS (SELECT id, CASE WHEN ring0[1] = ring0[-1] THEN ring0 ELSE list_append(ring0, ring0[1]) END AS ring FROM o),
e AS (
    SELECT id, i, ring[i] AS a, ring[i + 1] AS b,
           sqrt(power(ring[i + 1].x - ring[i].x, 2) + power(ring[i + 1].y - ring[i].y, 2)) AS len
    FROM (SELECT id, ring, unnest(range(1, len(ring))) AS i FROM c)
),
cum AS (
    SELECT *, sum(len) OVER (PARTITION BY id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS end_len
    FROM e
),
cum2 AS (SELECT *, coalesce(lag(end_len) OVER (PARTITION BY id ORDER BY i), 0.0) AS start_len FROM cum),
tot AS (SELECT id, arg_max(end_len, i) AS total, arg_min(a, i) AS v0 FROM cum GROUP BY id),
ks AS (SELECT id, total, v0, k, total * k / 4.0 AS t FROM tot, range(0, 5) r(k)),
hit AS (
    SELECT ks.id, ks.k, ks.t, ks.v0, ks.total,
           arg_min({'a': cum2.a, 'b': cum2.b, 's': cum2.start_len, 'e': cum2.end_len}, cum2.i) AS edge
    FROM ks LEFT JOIN cum2 ON cum2.id = ks.id AND cum2.end_len > ks.t
    GROUP BY ALL
),
samples AS (
    SELECT * FROM (
        SELECT id, CAST(k AS INTEGER) AS k,
               CASE WHEN k = 4 OR edge IS NULL OR total <= 0 THEN v0.x
                    ELSE edge.a.x + (t - edge.s) / (edge.e - edge.s) * (edge.b.x - edge.a.x) END AS x,
               CASE WHEN k = 4 OR edge IS NULL OR total <= 0 THEN v0.y
                    ELSE edge.a.y + (t - edge.s) / (edge.e - edge.s) * (edge.b.y - edge.a.y) END AS y
        FROM hit
    )
),
rings AS (
    SELECT id, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM port_polygons)
),
edges AS (
    SELECT id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT id, ring, unnest(range(1, len(ring))) AS i FROM rings)
),
wpi_pts AS (SELECT world_port_index_number AS k, geometry.parts[1][1][1].x AS px, geometry.parts[1][1][1].y AS py FROM wpi_ports),
wpi_near AS (
    -- Inside (odd number of ray crossings) or closer than the radius to an edge.
    SELECT k FROM (
        SELECT k, id,
               sum(CASE WHEN (y1 > py) <> (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS crossings,
               min(sqrt(power(px - (x1 + t * (x2 - x1)), 2) + power(py - (y1 + t * (y2 - y1)), 2))) AS dist
        FROM (
            SELECT k, px, py, id, x1, y1, x2, y2,
                   CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) > 0
                        THEN least(greatest(((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1))
                                            / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)), 0.0), 1.0)
                        ELSE 0.0 END AS t
            FROM wpi_pts, edges
        ) GROUP BY k, id
    ) WHERE crossings % 2 = 1 OR dist < 15000.0 / 111111.0
),
city_rows AS (SELECT name, geometry.parts[1][1][1].x AS x, geometry.parts[1][1][1].y AS y, count(*) AS copies FROM cities GROUP BY ALL),
city_pts AS (SELECT DISTINCT {'x': x, 'y': y} AS k, x AS px, y AS py FROM city_rows),
city_near AS (
    -- Inside (odd number of ray crossings) or closer than the radius to an edge.
    SELECT k FROM (
        SELECT k, id,
               sum(CASE WHEN (y1 > py) <> (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS crossings,
               min(sqrt(power(px - (x1 + t * (x2 - x1)), 2) + power(py - (y1 + t * (y2 - y1)), 2))) AS dist
        FROM (
            SELECT k, px, py, id, x1, y1, x2, y2,
                   CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) > 0
                        THEN least(greatest(((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1))
                                            / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)), 0.0), 1.0)
                        ELSE 0.0 END AS t
            FROM city_pts, edges
        ) GROUP BY k, id
    ) WHERE crossings % 2 = 1 OR dist < 15000.0 / 111111.0
),
places AS (
    SELECT 'wpi' AS kind, world_port_index_number AS wid, main_port_name AS name, geometry.parts[1][1][1].x AS x, geometry.parts[1][1][1].y AS y
    FROM wpi_ports WHERE world_port_index_number IN (SELECT k FROM wpi_near)
    UNION ALL
    SELECT 'city', NULL, name, x, y FROM city_rows WHERE {'x': x, 'y': y} IN (SELECT k FROM city_near)
),
g AS (
    SELECT s.id, s.k, c.kind, c.wid, c.name, c.x, c.y,
           atan((1 - 1 / 298.257223563) * tan(s.y * (pi() / 180))) AS b1,
           atan((1 - 1 / 298.257223563) * tan(c.y * (pi() / 180))) AS b2,
           (c.x - s.x) * (pi() / 180) AS dlon
    FROM samples s, places c
),
h AS (
    SELECT *, 2 * asin(sqrt(least(greatest(power(sin((b2 - b1) / 2), 2) + cos(b1) * cos(b2) * power(sin(dlon / 2), 2), 0.0), 1.0))) AS sigma
    FROM g
),
d AS (
    SELECT id, k, kind, wid, name, x, y,
           CASE WHEN sigma > 0 THEN 6378137.0 * (sigma - (1 / 298.257223563) / 2 * (
                    (sigma - sin(sigma)) * power(sin((b1 + b2) / 2), 2) * power(cos((b2 - b1) / 2), 2) / power(cos(sigma / 2), 2)
                  + (sigma + sin(sigma)) * power(cos((b1 + b2) / 2), 2) * power(sin((b2 - b1) / 2), 2) / power(sin(sigma / 2), 2)))
                ELSE 0.0 END AS distance
    FROM h
),
pairs AS (SELECT * FROM d WHERE distance <= 15000),
ranked AS (
    SELECT id, kind, wid, name, min(distance) AS distance FROM pairs GROUP BY id, kind, CASE WHEN kind = 'wpi' THEN CAST(wid AS VARCHAR) ELSE name END, wid, name
),
top AS (
    SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY id, kind ORDER BY distance, wid, name) <= 10
),
lists AS (
    SELECT id,
           list({'id': wid, 'name': name, 'distance': distance} ORDER BY distance, wid) FILTER (WHERE kind = 'wpi') AS wpi,
           list({'name': name, 'distance': distance} ORDER BY distance, name) FILTER (WHERE kind = 'city') AS city
    FROM top GROUP BY id
)
SELECT p.id,
       coalesce(l.wpi, []) AS wpi, coalesce(l.city, []) AS city
FROM port_polygons p LEFT JOIN lists l ON l.id = p.id
