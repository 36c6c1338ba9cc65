-- Countries each port shares a point with (edges meet, or a part of one
-- lies inside the other); one null row for a port touching none.
WITH l_rings AS (
    SELECT id AS k, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
    FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM port_polygons)
),
l_e AS (
    SELECT k, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT k, ring, unnest(range(1, len(ring))) AS i FROM l_rings)
),
l_v AS (
    SELECT k, part[1][1].x AS px, part[1][1].y AS py
    FROM (SELECT id AS k, unnest(geometry.parts) AS part FROM port_polygons) WHERE len(part) > 0 AND len(part[1]) > 0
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
SELECT p.id, pairs.r AS adm0_a3, p.country_code AS listed_code,
       coalesce(upper(trim(p.country_code)) = pairs.r, false) AS matches
FROM port_polygons p LEFT JOIN pairs ON pairs.l = p.id
