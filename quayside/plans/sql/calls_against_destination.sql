-- Port calls with the destination last declared by then, and whether that is
-- the name of a port-index place in or near the port.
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
rings AS (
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
    SELECT k, id FROM (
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
said AS (
    SELECT MMSI, TIMESTAMPUTC AS t, nullif(upper(regexp_replace(regexp_replace(DESTINATION, '^[\s>]+', ''), '\s+$', '')), '') AS dest
    FROM ais_reports
),
names AS (
    SELECT DISTINCT id, nullif(upper(regexp_replace(regexp_replace(main_port_name, '^[\s>]+', ''), '\s+$', '')), '') AS name
    FROM near JOIN wpi_ports ON k = world_port_index_number
),
declared AS (
    SELECT c.MMSI, c.TIMESTAMPUTC_PORTCALL, arg_min(dest, row(-epoch_us(t), dest)) AS declared
    FROM calls c JOIN said s ON s.MMSI = c.MMSI AND s.t <= c.TIMESTAMPUTC_PORTCALL AND s.dest IS NOT NULL GROUP BY ALL
)
SELECT c.MMSI, c.TIMESTAMPUTC_PORTCALL, c.port_id, c.prev_port_id, d.declared,
       CASE WHEN d.declared IS NOT NULL THEN EXISTS (SELECT 1 FROM names WHERE id = c.port_id AND name = d.declared) END AS as_declared
FROM calls c LEFT JOIN declared d USING (MMSI, TIMESTAMPUTC_PORTCALL)
