-- Per port-index point: the nearest point on any land boundary (planar
-- degrees, ties by smaller x then y) and the WGS84 distance in metres from
-- the listed latitude/longitude to it (Lambert's formula; null without
-- latitude).
WITH rings AS (
    SELECT CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT unnest(flatten(geometry.parts)) AS ring FROM land)
),
edges AS (
    SELECT ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT ring, unnest(range(1, len(ring))) AS i FROM rings)
),
p AS (
    SELECT world_port_index_number, latitude, longitude,
           geometry.parts[1][1][1].x AS px, geometry.parts[1][1][1].y AS py
    FROM wpi_ports
),
t AS (
    SELECT p.*, x1, y1, x2 - x1 AS dx, y2 - y1 AS dy,
           CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) > 0
                THEN least(greatest(((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1))
                                    / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)), 0.0), 1.0)
                ELSE 0.0 END AS u
    FROM p, edges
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
)
SELECT world_port_index_number, snap_x, snap_y,
       CASE WHEN lat1 IS NULL OR lon1 IS NULL THEN NULL
            WHEN sigma > 0 THEN 6378137.0 * (sigma - (1 / 298.257223563) / 2 * (
                (sigma - sin(sigma)) * power(sin((b1 + b2) / 2), 2) * power(cos((b2 - b1) / 2), 2) / power(cos(sigma / 2), 2)
              + (sigma + sin(sigma)) * power(cos((b1 + b2) / 2), 2) * power(sin((b2 - b1) / 2), 2) / power(sin(sigma / 2), 2)))
            ELSE 0.0 END AS distance_m
FROM h
