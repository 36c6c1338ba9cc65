-- Port calls over the decoded message stream.
WITH m AS (
    -- Redelivered copies are exact repeats of (partition, offset).
    SELECT DISTINCT * FROM ais_messages
),
j AS (
    SELECT "partition", "offset", value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM m
),
t AS (
    SELECT *,
           CASE WHEN ok THEN trim(json_extract_string(value, '$.MMSI')) END AS mmsi_t,
           CASE WHEN ok THEN trim(json_extract_string(value, '$.TIMESTAMPUTC')) END AS time_t,
           CASE WHEN ok THEN json_extract_string(value, '$.LATITUDE') END AS lat_t,
           CASE WHEN ok THEN json_extract_string(value, '$.LONGITUDE') END AS lon_t,
           CASE WHEN ok THEN json_extract_string(value, '$.h3_cell') END AS cell_t,
           CASE WHEN ok THEN json_extract_string(value, '$.SOG') END AS sog_t,
           CASE WHEN ok THEN json_extract_string(value, '$.COG') END AS cog_t,
           CASE WHEN ok THEN json_extract_string(value, '$.TRUEHEADING') END AS hdg_t,
           CASE WHEN ok THEN json_extract_string(value, '$.ROT') END AS rot_t,
           CASE WHEN ok THEN json_extract_string(value, '$.NAVSTATUSCODE') END AS nav_t,
           CASE WHEN ok THEN json_extract_string(value, '$.SHIPANDCARGOTYPECODE') END AS type_t,
           CASE WHEN ok THEN json_extract_string(value, '$.MAXDRAUGHT') END AS draught_t,
           CASE WHEN ok THEN json_extract_string(value, '$.DESTINATION') END AS DESTINATION
    FROM j
),
d AS (
    SELECT "partition", "offset", value, ok, time_t,
           TRY_CAST(mmsi_t AS BIGINT) AS MMSI,
           CASE WHEN regexp_full_match(time_t, '-?[0-9]+(\.0+)?')
                THEN make_timestamp(CAST(TRY_CAST(time_t AS DECIMAL(38, 3)) AS BIGINT) * 1000)
                WHEN regexp_full_match(time_t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
                THEN TRY_CAST(replace(time_t, 'Z', '') AS TIMESTAMP) END AS TIMESTAMPUTC,
           TRY_CAST(trim(lat_t) AS DOUBLE) AS LATITUDE,
           TRY_CAST(trim(lon_t) AS DOUBLE) AS LONGITUDE,
           TRY_CAST(trim(cell_t) AS BIGINT) AS h3_cell,
           TRY_CAST(trim(sog_t) AS DOUBLE) AS SOG,
           TRY_CAST(trim(cog_t) AS DOUBLE) AS COG,
           TRY_CAST(trim(hdg_t) AS DOUBLE) AS TRUEHEADING,
           TRY_CAST(trim(rot_t) AS DOUBLE) AS ROT,
           TRY_CAST(trim(nav_t) AS BIGINT) AS NAVSTATUSCODE,
           TRY_CAST(trim(type_t) AS INTEGER) AS SHIPANDCARGOTYPECODE,
           TRY_CAST(trim(draught_t) AS DOUBLE) AS MAXDRAUGHT,
           DESTINATION
    FROM t
),
r AS (
    SELECT *, CASE WHEN NOT ok THEN 'invalid_json'
                   WHEN MMSI IS NULL THEN 'missing_mmsi'
                   WHEN time_t IS NULL THEN 'missing_time'
                   WHEN TIMESTAMPUTC IS NULL THEN 'bad_time' END AS reason
    FROM d
),
ais_reports AS (
    SELECT MMSI, TIMESTAMPUTC, LATITUDE, LONGITUDE, h3_cell, SOG, COG, TRUEHEADING, ROT, NAVSTATUSCODE,
           SHIPANDCARGOTYPECODE, MAXDRAUGHT, DESTINATION
    FROM r WHERE reason IS NULL
),
cover AS (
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
)
SELECT * FROM calls
