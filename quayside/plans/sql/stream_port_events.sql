-- Port events over the decoded message stream.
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
ev_r AS (
    SELECT *, abs(abs(COG) - abs(TRUEHEADING)) AS drift,
           (epoch_us(TIMESTAMPUTC) // 1800000000) * 1800000000 AS pane
    FROM ais_reports
),
x AS (
    SELECT r.*, pane - k * 1800000000 AS win FROM ev_r r, range(12) t(k)
),
g AS (
    SELECT MMSI, win,
           count(*) AS n,
           max(SOG) AS max_sog,
           arg_min({'lat': LATITUDE, 'lon': LONGITUDE, 'cell': h3_cell, 'type': SHIPANDCARGOTYPECODE},
                   row(TIMESTAMPUTC, LONGITUDE, LATITUDE)) AS f,
           count(DISTINCT coalesce(h3_cell::VARCHAR, '<null>')) AS cells,
           count(DISTINCT coalesce(MAXDRAUGHT::VARCHAR, '<null>')) AS draughts,
           count(DISTINCT coalesce('v' || DESTINATION, '<null>')) AS destinations,
           bool_or(coalesce(NAVSTATUSCODE = 5, false)) AS moored,
           bool_or(coalesce(NAVSTATUSCODE = 1, false)) AS anchored,
           list_sort(list(COG) FILTER (WHERE COG IS NOT NULL)) AS c,
           list_sort(list(drift) FILTER (WHERE drift IS NOT NULL)) AS d,
           list_sort(list(ROT) FILTER (WHERE ROT IS NOT NULL)) AS t,
           max(TIMESTAMPUTC) AS last_timestamp
    FROM x GROUP BY MMSI, win
),
s AS (
    SELECT *,
           abs(c[CAST(floor((len(c) - 1) * 0.25 + 0.5) AS BIGINT) + 1] - c[CAST(floor((len(c) - 1) * 0.75 + 0.5) AS BIGINT) + 1]) AS cog_iqr,
           abs(d[CAST(floor((len(d) - 1) * 0.25 + 0.5) AS BIGINT) + 1] - d[CAST(floor((len(d) - 1) * 0.75 + 0.5) AS BIGINT) + 1]) AS drift_iqr,
           abs(t[CAST(floor((len(t) - 1) * 0.25 + 0.5) AS BIGINT) + 1] - t[CAST(floor((len(t) - 1) * 0.75 + 0.5) AS BIGINT) + 1]) AS rot_iqr
    FROM g WHERE n >= 30
)
SELECT MMSI, make_timestamp(win) AS TIMESTAMPUTC, f.lat AS LATITUDE, f.lon AS LONGITUDE, f.cell AS h3_cell,
       last_timestamp, cog_iqr,
       CAST(moored AS TINYINT) AS moored_event,
       CAST(anchored AS TINYINT) AS anchored_event,
       coalesce(max_sog = 1, false) AS no_sog_event,
       CAST(cells = 1 AS TINYINT) AS no_movement_event,
       CAST(coalesce(drift_iqr >= 90, false) AS TINYINT) AS drifting_event,
       CAST(coalesce(rot_iqr <= 10, false) AS TINYINT) AS rate_of_turn_event,
       CAST(destinations >= 2 AS TINYINT) AS destination_changed_event,
       CAST(draughts >= 2 AS TINYINT) AS draught_changed_event,
       CAST(coalesce(f.type IN (52, 53), false) AS TINYINT) AS towing_event
FROM s
WHERE moored OR anchored OR coalesce(max_sog <= 0.2, false) OR cells = 1 OR draughts >= 2
   OR coalesce(drift_iqr >= 90, false) OR coalesce(cog_iqr <= 10, false) OR coalesce(rot_iqr <= 10, false)
   OR destinations >= 2
