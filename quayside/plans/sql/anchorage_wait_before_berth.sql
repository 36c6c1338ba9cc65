-- Berth stays whose vessel's previous stay was at an anchorage left at most
-- 24 hours before the berth arrival, with the hours from anchorage arrival.
WITH a_cover AS (
    -- Cells whose centre is inside a port (even-odd rule): each ring edge is
    -- cut at the cell-row centre lines it straddles, crossings are paired in
    -- x order per row, and each pair spans the cells whose centres lie in it.
    WITH rings AS (
        SELECT id, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
        FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM port_polygons WHERE is_anchorage)
    ),
    edges AS (
        SELECT id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
        FROM (SELECT id, ring, unnest(range(1, len(ring))) AS i FROM rings)
    ),
    rows_ AS (
        SELECT id, x1, y1, x2, y2,
               unnest(range(CAST(floor((least(y1, y2) + 90.0) / 0.0005 - 0.5) AS BIGINT),
                            CAST(ceil((greatest(y1, y2) + 90.0) / 0.0005 - 0.5) AS BIGINT) + 1)) AS r
        FROM edges WHERE y1 <> y2
    ),
    xs AS (
        SELECT id, r, x1 + (((r + 0.5) * 0.0005 - 90.0) - y1) * (x2 - x1) / (y2 - y1) AS x
        FROM rows_ WHERE (y1 > (r + 0.5) * 0.0005 - 90.0) <> (y2 > (r + 0.5) * 0.0005 - 90.0)
    ),
    ranked AS (SELECT id, r, x, (row_number() OVER (PARTITION BY id, r ORDER BY x) - 1) // 2 AS k FROM xs),
    spans AS (
        SELECT id, r, greatest(CAST(ceil((min(x) + 180.0) / 0.0005 - 0.5) AS BIGINT), 0) AS c0,
               least(CAST(ceil((max(x) + 180.0) / 0.0005 - 0.5) AS BIGINT) - 1, 719999) AS c1
        FROM ranked GROUP BY id, r, k HAVING count(*) = 2
    )
    SELECT id AS port_id, r * 720000 + unnest(range(c0, c1 + 1)) AS h3_cell FROM spans WHERE c1 >= c0
),
a_area AS (SELECT h3_cell, min(port_id) AS port_id FROM a_cover GROUP BY 1),
a_r AS (
    SELECT d.MMSI, d.TIMESTAMPUTC, d.LONGITUDE, d.LATITUDE, a.port_id
    FROM (SELECT DISTINCT * FROM ais_reports) d LEFT JOIN a_area a USING (h3_cell)
),
a_w AS (
    SELECT *, lag(port_id) OVER o AS pp, lag(TIMESTAMPUTC) OVER o AS pt
    FROM a_r WINDOW o AS (PARTITION BY MMSI ORDER BY TIMESTAMPUTC, LONGITUDE, LATITUDE, port_id NULLS FIRST)
),
a_s AS (
    SELECT *, sum(CASE WHEN pt IS NULL OR pp IS DISTINCT FROM port_id OR epoch_us(TIMESTAMPUTC) - epoch_us(pt) > 7200000000
                       THEN 1 ELSE 0 END) OVER (PARTITION BY MMSI ORDER BY TIMESTAMPUTC, LONGITUDE, LATITUDE, port_id NULLS FIRST
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM a_w
),
a_stays AS (
    SELECT MMSI, min(port_id) AS port_id, min(TIMESTAMPUTC) AS arrival, max(TIMESTAMPUTC) AS departure, count(*) AS reports,
       (epoch_us(max(TIMESTAMPUTC)) - epoch_us(min(TIMESTAMPUTC))) / 3600000000.0 AS hours
FROM a_s WHERE port_id IS NOT NULL GROUP BY MMSI, run HAVING count(*) >= 2
),
b_cover AS (
    -- Cells whose centre is inside a port (even-odd rule): each ring edge is
    -- cut at the cell-row centre lines it straddles, crossings are paired in
    -- x order per row, and each pair spans the cells whose centres lie in it.
    WITH rings AS (
        SELECT id, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
        FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM port_polygons WHERE NOT is_anchorage)
    ),
    edges AS (
        SELECT id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
        FROM (SELECT id, ring, unnest(range(1, len(ring))) AS i FROM rings)
    ),
    rows_ AS (
        SELECT id, x1, y1, x2, y2,
               unnest(range(CAST(floor((least(y1, y2) + 90.0) / 0.0005 - 0.5) AS BIGINT),
                            CAST(ceil((greatest(y1, y2) + 90.0) / 0.0005 - 0.5) AS BIGINT) + 1)) AS r
        FROM edges WHERE y1 <> y2
    ),
    xs AS (
        SELECT id, r, x1 + (((r + 0.5) * 0.0005 - 90.0) - y1) * (x2 - x1) / (y2 - y1) AS x
        FROM rows_ WHERE (y1 > (r + 0.5) * 0.0005 - 90.0) <> (y2 > (r + 0.5) * 0.0005 - 90.0)
    ),
    ranked AS (SELECT id, r, x, (row_number() OVER (PARTITION BY id, r ORDER BY x) - 1) // 2 AS k FROM xs),
    spans AS (
        SELECT id, r, greatest(CAST(ceil((min(x) + 180.0) / 0.0005 - 0.5) AS BIGINT), 0) AS c0,
               least(CAST(ceil((max(x) + 180.0) / 0.0005 - 0.5) AS BIGINT) - 1, 719999) AS c1
        FROM ranked GROUP BY id, r, k HAVING count(*) = 2
    )
    SELECT id AS port_id, r * 720000 + unnest(range(c0, c1 + 1)) AS h3_cell FROM spans WHERE c1 >= c0
),
b_area AS (SELECT h3_cell, min(port_id) AS port_id FROM b_cover GROUP BY 1),
b_r AS (
    SELECT d.MMSI, d.TIMESTAMPUTC, d.LONGITUDE, d.LATITUDE, a.port_id
    FROM (SELECT DISTINCT * FROM ais_reports) d LEFT JOIN b_area a USING (h3_cell)
),
b_w AS (
    SELECT *, lag(port_id) OVER o AS pp, lag(TIMESTAMPUTC) OVER o AS pt
    FROM b_r WINDOW o AS (PARTITION BY MMSI ORDER BY TIMESTAMPUTC, LONGITUDE, LATITUDE, port_id NULLS FIRST)
),
b_s AS (
    SELECT *, sum(CASE WHEN pt IS NULL OR pp IS DISTINCT FROM port_id OR epoch_us(TIMESTAMPUTC) - epoch_us(pt) > 7200000000
                       THEN 1 ELSE 0 END) OVER (PARTITION BY MMSI ORDER BY TIMESTAMPUTC, LONGITUDE, LATITUDE, port_id NULLS FIRST
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM b_w
),
b_stays AS (
    SELECT MMSI, min(port_id) AS port_id, min(TIMESTAMPUTC) AS arrival, max(TIMESTAMPUTC) AS departure, count(*) AS reports,
       (epoch_us(max(TIMESTAMPUTC)) - epoch_us(min(TIMESTAMPUTC))) / 3600000000.0 AS hours
FROM b_s WHERE port_id IS NOT NULL GROUP BY MMSI, run HAVING count(*) >= 2
),
stays_all AS (
    SELECT MMSI, port_id, arrival, departure, true AS at_anchorage FROM a_stays
    UNION ALL
    SELECT MMSI, port_id, arrival, departure, false FROM b_stays
),
l AS (
    SELECT *, lag({'p': port_id, 'a': arrival, 'd': departure, 'k': at_anchorage})
                  OVER (PARTITION BY MMSI ORDER BY arrival, at_anchorage, port_id) AS prev
    FROM stays_all
)
SELECT MMSI, prev.p AS anchorage_id, prev.a AS anchorage_arrival, port_id AS berth_port_id, arrival AS berth_arrival,
       (epoch_us(arrival) - epoch_us(prev.a)) / 3600000000.0 AS wait_hours
FROM l
WHERE NOT at_anchorage AND prev.k AND epoch_us(arrival) - epoch_us(prev.d) BETWEEN 0 AND 86400000000
