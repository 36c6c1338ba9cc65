-- Per vessel and sliding 6-hour window (start every 30 minutes since
-- 1970-01-01): counts, maximum speed, distinct counts (null is a value) and
-- nearest-rank interquartile spreads, by expanding each report to its windows.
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
           count(*) AS number_of_messages,
           max(SOG) AS max_sog,
           count(DISTINCT coalesce(h3_cell::VARCHAR, '<null>')) AS number_of_h3_cells,
           count(DISTINCT coalesce(MAXDRAUGHT::VARCHAR, '<null>')) AS draught_count,
           count(DISTINCT coalesce('v' || DESTINATION, '<null>')) AS destination_count,
           list_sort(list(COG) FILTER (WHERE COG IS NOT NULL)) AS c,
           list_sort(list(drift) FILTER (WHERE drift IS NOT NULL)) AS d,
           list_sort(list(ROT) FILTER (WHERE ROT IS NOT NULL)) AS t,
           max(TIMESTAMPUTC) AS last_timestamp
    FROM x GROUP BY MMSI, win
)
SELECT MMSI, make_timestamp(win) AS window_start, number_of_messages, max_sog,
       number_of_h3_cells, draught_count, destination_count,
       abs(c[CAST(floor((len(c) - 1) * 0.25 + 0.5) AS BIGINT) + 1] - c[CAST(floor((len(c) - 1) * 0.75 + 0.5) AS BIGINT) + 1]) AS cog_iqr,
       abs(d[CAST(floor((len(d) - 1) * 0.25 + 0.5) AS BIGINT) + 1] - d[CAST(floor((len(d) - 1) * 0.75 + 0.5) AS BIGINT) + 1]) AS drift_iqr,
       abs(t[CAST(floor((len(t) - 1) * 0.25 + 0.5) AS BIGINT) + 1] - t[CAST(floor((len(t) - 1) * 0.75 + 0.5) AS BIGINT) + 1]) AS rate_of_turn_iqr,
       last_timestamp
FROM g
