-- Moored and anchored windows (6 h every 30 min, 30+ reports) per port of
-- the window's first report cell.
WITH cover AS (
    -- Cells whose centre is inside a port (even-odd rule): each ring edge is
    -- cut at the cell-row centre lines it straddles, crossings are paired in
    -- x order per row, and each pair spans the cells whose centres lie in it.
    WITH rings AS (
        SELECT id, CASE WHEN ring[1] = ring[-1] THEN ring ELSE list_append(ring, ring[1]) END AS ring
        FROM (SELECT id, unnest(flatten(geometry.parts)) AS ring FROM port_polygons)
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
r AS (SELECT *, (epoch_us(TIMESTAMPUTC) // 1800000000) * 1800000000 AS pane FROM ais_reports),
x AS (SELECT r.*, pane - k * 1800000000 AS win FROM r, range(12) t(k)),
g AS (
    SELECT MMSI, win, count(*) AS n,
           bool_or(coalesce(NAVSTATUSCODE = 5, false)) AS moored,
           bool_or(coalesce(NAVSTATUSCODE = 1, false)) AS anchored,
           arg_min({'c': h3_cell}, row(TIMESTAMPUTC, LONGITUDE, LATITUDE, h3_cell)).c AS cell
    FROM x GROUP BY ALL
)
SELECT c.port_id, count(*) FILTER (WHERE moored) AS moored_windows,
       count(*) FILTER (WHERE anchored) AS anchored_windows, count(DISTINCT MMSI) AS vessels
FROM g JOIN cover c ON c.h3_cell = g.cell
WHERE n >= 30 AND (moored OR anchored) GROUP BY 1
