-- Per port: rings, distinct vertices per ring summed, planar length of all
-- closed rings, and area as outlines minus holes (absolute shoelace per ring).
WITH parts AS (
    SELECT id, unnest(geometry.parts) AS part, generate_subscripts(geometry.parts, 1) AS p FROM port_polygons
),
rings AS (
    SELECT id, p, r, ring, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS closed
    FROM (SELECT id, p, unnest(part) AS ring, generate_subscripts(part, 1) AS r FROM parts)
),
m AS (
    SELECT id, r, len(list_distinct(ring)) AS vertices,
           coalesce(list_sum(list_transform(range(1, len(closed)), lambda i:
               sqrt(power(closed[i + 1].x - closed[i].x, 2) + power(closed[i + 1].y - closed[i].y, 2)))), 0.0) AS len,
           abs(coalesce(list_sum(list_transform(range(1, len(closed)), lambda i:
               closed[i].x * closed[i + 1].y - closed[i + 1].x * closed[i].y)), 0.0) / 2.0) AS area
    FROM rings
)
SELECT id, CAST(count(*) AS INTEGER) AS rings, CAST(sum(vertices) AS INTEGER) AS vertices, sum(len) AS perimeter_deg,
       sum(CASE WHEN r = 1 THEN area ELSE -area END) AS area_deg2
FROM m GROUP BY id
