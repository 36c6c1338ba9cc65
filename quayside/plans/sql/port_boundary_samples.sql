-- Points at k/4 (k = 0..4) of the planar length of each port's first outline
-- (closed), walking from its first vertex; sample 4 is the first vertex.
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
)
SELECT id, CAST(k AS INTEGER) AS k,
       CASE WHEN k = 4 OR edge IS NULL OR total <= 0 THEN v0.x
            ELSE edge.a.x + (t - edge.s) / (edge.e - edge.s) * (edge.b.x - edge.a.x) END AS x,
       CASE WHEN k = 4 OR edge IS NULL OR total <= 0 THEN v0.y
            ELSE edge.a.y + (t - edge.s) / (edge.e - edge.s) * (edge.b.y - edge.a.y) END AS y
FROM hit
