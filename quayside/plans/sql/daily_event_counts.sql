-- Per UTC day of window start: port-event windows, vessels, and windows
-- moored, anchored, drifting and towing.
WITH r AS (
    SELECT *, abs(abs(COG) - abs(TRUEHEADING)) AS drift,
           (epoch_us(TIMESTAMPUTC) // 1800000000) * 1800000000 AS pane
    FROM ais_reports
),
x AS (
    SELECT r.*, pane - k * 1800000000 AS win FROM r, range(12) t(k)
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
),
e AS (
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
)
SELECT CAST(TIMESTAMPUTC AS DATE) AS day, count(*) AS windows, count(DISTINCT MMSI) AS vessels,
       sum(moored_event)::BIGINT AS moored, sum(anchored_event)::BIGINT AS anchored,
       sum(drifting_event)::BIGINT AS drifting, sum(towing_event)::BIGINT AS towing
FROM e GROUP BY 1
