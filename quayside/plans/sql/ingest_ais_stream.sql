-- Decoded stream messages: each (partition, offset) once, JSON fields typed,
-- report time from epoch milliseconds or ISO-8601 text with Z; valid ones.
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
)
SELECT "partition", "offset", MMSI, TIMESTAMPUTC, LATITUDE, LONGITUDE, h3_cell, SOG, COG, TRUEHEADING, ROT, NAVSTATUSCODE, SHIPANDCARGOTYPECODE, MAXDRAUGHT, DESTINATION
FROM r WHERE reason IS NULL
