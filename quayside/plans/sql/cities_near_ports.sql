-- Cities near a port (inside or within 15000/111111 degrees), rows listed
-- more than once dropped entirely.
WITH rings AS (
    SELECT id, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM port_polygons)
),
edges AS (
    SELECT id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT id, ring, unnest(range(1, len(ring))) AS i FROM rings)
),
c AS (SELECT name, geometry.parts[1][1][1].x AS x, geometry.parts[1][1][1].y AS y, count(*) AS copies FROM cities GROUP BY ALL),
pts AS (SELECT DISTINCT {'x': x, 'y': y} AS k, x AS px, y AS py FROM c),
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
)
SELECT name, x, y FROM c WHERE copies = 1 AND {'x': x, 'y': y} IN (SELECT k FROM near)
