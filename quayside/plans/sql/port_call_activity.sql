-- Port calls with the vessel's six-hour windows of at least 30 reports that
-- hold the call's time, and what the vessel did in them.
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
stops AS (
    SELECT r.*, c.port_id FROM ais_reports r JOIN cover c USING (h3_cell) WHERE r.SOG = 0
),
b AS (
    SELECT MMSI, (epoch_us(TIMESTAMPUTC) - 1) // 432000000000 AS bucket,
           arg_min({'lon': LONGITUDE, 'lat': LATITUDE, 'type': SHIPANDCARGOTYPECODE, 't': TIMESTAMPUTC, 'p': port_id},
                   row(TIMESTAMPUTC, port_id, LONGITUDE, LATITUDE)) AS f
    FROM stops GROUP BY ALL
),
l AS (SELECT *, lag(f.p) OVER (PARTITION BY MMSI ORDER BY f.t, f.p) AS prev FROM b),
calls AS (
    SELECT MMSI, f.lon AS LONGITUDE, f.lat AS LATITUDE, f.type AS SHIPANDCARGOTYPECODE,
           f.t AS TIMESTAMPUTC_PORTCALL, f.p AS port_id, prev AS prev_port_id
    FROM l WHERE prev IS NOT NULL AND prev <> f.p
),
starts AS (
    SELECT *, unnest(range(12)) AS k FROM ais_reports
),
windows AS (
    SELECT MMSI, (epoch_us(TIMESTAMPUTC) // 1800000000 - k) * 1800000000 AS s,
           bool_or(coalesce(NAVSTATUSCODE = 5, false)) AS moored, bool_or(coalesce(NAVSTATUSCODE = 1, false)) AS anchored,
           count(DISTINCT MAXDRAUGHT) + CAST(count(*) > count(MAXDRAUGHT) AS INT) >= 2 AS draught_changed
    FROM starts GROUP BY ALL HAVING count(*) >= 30
)
SELECT c.MMSI, TIMESTAMPUTC_PORTCALL, port_id, prev_port_id, count(s) AS windows,
       coalesce(bool_or(moored), false) AS moored, coalesce(bool_or(anchored), false) AS anchored,
       coalesce(bool_or(draught_changed), false) AS draught_changed
FROM calls c LEFT JOIN windows w
  ON w.MMSI = c.MMSI AND s <= epoch_us(TIMESTAMPUTC_PORTCALL) AND epoch_us(TIMESTAMPUTC_PORTCALL) < s + 21600000000
GROUP BY c.MMSI, TIMESTAMPUTC_PORTCALL, port_id, prev_port_id
