-- Stays at berth ports, with the vessel's last draught before arrival and its
-- first one after departure.
WITH cover AS (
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
area AS (SELECT h3_cell, min(port_id) AS port_id FROM cover GROUP BY 1),
r AS (
    SELECT d.MMSI, d.TIMESTAMPUTC, a.port_id,
           row_number() OVER (PARTITION BY d.MMSI ORDER BY d.TIMESTAMPUTC, d.LONGITUDE, d.LATITUDE, d.h3_cell) AS n
    FROM (SELECT DISTINCT * FROM ais_reports WHERE h3_cell IS NOT NULL) d LEFT JOIN area a USING (h3_cell)
),
w AS (SELECT *, lag(port_id) OVER o AS pp, lag(TIMESTAMPUTC) OVER o AS pt FROM r WINDOW o AS (PARTITION BY MMSI ORDER BY n)),
s AS (
    SELECT *, sum(CASE WHEN pt IS NULL OR pp IS DISTINCT FROM port_id OR epoch_us(TIMESTAMPUTC) - epoch_us(pt) > 7200000000
                       THEN 1 ELSE 0 END) OVER (PARTITION BY MMSI ORDER BY n) AS run
    FROM w
),
stays AS (
    SELECT MMSI, min(port_id) AS port_id, min(TIMESTAMPUTC) AS arrival, max(TIMESTAMPUTC) AS departure
    FROM s WHERE port_id IS NOT NULL GROUP BY MMSI, run HAVING count(*) >= 2
),
known AS (SELECT MMSI, TIMESTAMPUTC AS t, MAXDRAUGHT AS d FROM ais_reports WHERE MAXDRAUGHT IS NOT NULL AND MAXDRAUGHT <> 0),
found AS (
    SELECT s.*,
           (SELECT min(k.d) FROM known k WHERE k.MMSI = s.MMSI AND k.t =
               (SELECT max(t) FROM known k WHERE k.MMSI = s.MMSI AND k.t < s.arrival)) AS draught_before,
           (SELECT min(k.d) FROM known k WHERE k.MMSI = s.MMSI AND k.t =
               (SELECT min(t) FROM known k WHERE k.MMSI = s.MMSI AND k.t > s.departure)) AS draught_after
    FROM stays s
)
SELECT *, CASE WHEN draught_after > draught_before THEN 'loaded' WHEN draught_after < draught_before THEN 'unloaded'
               WHEN draught_after = draught_before THEN 'unchanged' END AS cargo
FROM found
