-- The port table plus a 500 m disc port (64 segments) around each port-index
-- point covered by no port and within 15 km of a coast, snapped to the
-- coast; new ids follow the largest id in port-index order; one row per
-- country the disc shares a point with, one null row if none.
WITH rings AS (
    SELECT id, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM port_polygons)
),
edges AS (
    SELECT id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT id, ring, unnest(range(1, len(ring))) AS i FROM rings)
),
pts AS (SELECT world_port_index_number AS k, geometry.parts[1][1][1].x AS px, geometry.parts[1][1][1].y AS py FROM wpi_ports),
near AS (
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
            FROM pts, edges
        ) GROUP BY k, id
    ) WHERE crossings % 2 = 1 OR dist < 15000.0 / 111111.0
),
land_rings AS (
    SELECT CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT unnest(flatten(geometry.parts)) AS ring FROM land)
),
land_edges AS (
    SELECT ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT ring, unnest(range(1, len(ring))) AS i FROM land_rings)
),
p AS (
    SELECT world_port_index_number, latitude, longitude,
           geometry.parts[1][1][1].x AS px, geometry.parts[1][1][1].y AS py
    FROM wpi_ports WHERE world_port_index_number NOT IN (SELECT k FROM near)
),
t AS (
    SELECT p.*, x1, y1, x2 - x1 AS dx, y2 - y1 AS dy,
           CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) > 0
                THEN least(greatest(((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1))
                                    / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)), 0.0), 1.0)
                ELSE 0.0 END AS u
    FROM p, land_edges
),
q AS (SELECT *, x1 + u * dx AS qx, y1 + u * dy AS qy FROM t),
best AS (
    SELECT world_port_index_number, any_value(latitude) AS lat1, any_value(longitude) AS lon1,
           arg_min({'x': qx, 'y': qy}, row(sqrt(power(px - qx, 2) + power(py - qy, 2)), qx, qy)) AS s
    FROM q GROUP BY 1
),
g AS (
    SELECT *, s.x AS snap_x, s.y AS snap_y,
           atan((1 - 1 / 298.257223563) * tan(lat1 * (pi() / 180))) AS b1,
           atan((1 - 1 / 298.257223563) * tan(s.y * (pi() / 180))) AS b2,
           (s.x - lon1) * (pi() / 180) AS dlon
    FROM best
),
h AS (
    SELECT *, 2 * asin(sqrt(least(greatest(power(sin((b2 - b1) / 2), 2) + cos(b1) * cos(b2) * power(sin(dlon / 2), 2), 0.0), 1.0))) AS sigma
    FROM g
),
snapped AS (
    SELECT world_port_index_number, snap_x, snap_y,
           CASE WHEN lat1 IS NULL OR lon1 IS NULL THEN NULL
                WHEN sigma > 0 THEN 6378137.0 * (sigma - (1 / 298.257223563) / 2 * (
                    (sigma - sin(sigma)) * power(sin((b1 + b2) / 2), 2) * power(cos((b2 - b1) / 2), 2) / power(cos(sigma / 2), 2)
                  + (sigma + sin(sigma)) * power(cos((b1 + b2) / 2), 2) * power(sin((b2 - b1) / 2), 2) / power(sin(sigma / 2), 2)))
                ELSE 0.0 END AS distance_m
    FROM h
),
kept AS (
    SELECT *, (SELECT max(id) FROM port_polygons) + row_number() OVER (ORDER BY world_port_index_number) AS id
    FROM snapped WHERE distance_m <= 15000
),
new_ports AS (
    SELECT id, {'type': 'Polygon', 'parts': [[list_transform(range(0, 65), lambda j:
        CASE WHEN j = 64 THEN {'x': snap_x + 500.0 / 111111.0, 'y': snap_y}
             ELSE {'x': snap_x + 500.0 / 111111.0 * cos(j * (2 * pi() / 64)), 'y': snap_y + 500.0 / 111111.0 * sin(j * (2 * pi() / 64))} END)]]} AS geometry
    FROM kept
),
l_rings AS (
    SELECT id AS k, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM new_ports)
),
l_e AS (
    SELECT k, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT k, ring, unnest(range(1, len(ring))) AS i FROM l_rings)
),
l_v AS (
    SELECT k, part[1][1].x AS px, part[1][1].y AS py
    FROM (SELECT id AS k, unnest(geometry.parts) AS part FROM new_ports) WHERE len(part) > 0 AND len(part[1]) > 0
),
r_rings AS (
    SELECT adm0_a3 AS k, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT adm0_a3, unnest(flatten(geometry.parts)) AS ring FROM countries)
),
r_e AS (
    SELECT k, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT k, ring, unnest(range(1, len(ring))) AS i FROM r_rings)
),
r_v AS (
    SELECT k, part[1][1].x AS px, part[1][1].y AS py
    FROM (SELECT adm0_a3 AS k, unnest(geometry.parts) AS part FROM countries) WHERE len(part) > 0 AND len(part[1]) > 0
),
pairs AS (
    SELECT DISTINCT a.k AS l, b.k AS r FROM l_e a, r_e b WHERE (sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))) * (sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1))) <= 0 AND (sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))) * (sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1))) <= 0 AND (NOT ((sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))) = 0 AND (sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1))) = 0) OR (greatest(least(a.x1, a.x2), least(b.x1, b.x2)) <= least(greatest(a.x1, a.x2), greatest(b.x1, b.x2)) AND greatest(least(a.y1, a.y2), least(b.y1, b.y2)) <= least(greatest(a.y1, a.y2), greatest(b.y1, b.y2))))
    UNION
    SELECT pk, ek FROM (SELECT p.k AS pk, e.k AS ek FROM l_v p, r_e e
    GROUP BY p.k, p.px, p.py, e.k
    HAVING sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py) AND p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) % 2 = 1)
    UNION
    SELECT ek, pk FROM (SELECT p.k AS pk, e.k AS ek FROM r_v p, l_e e
    GROUP BY p.k, p.px, p.py, e.k
    HAVING sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py) AND p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) % 2 = 1)
)
SELECT id, country_code, is_anchorage, geometry FROM port_polygons
UNION ALL
SELECT n.id, pairs.r AS country_code, false AS is_anchorage, n.geometry FROM new_ports n LEFT JOIN pairs ON pairs.l = n.id
