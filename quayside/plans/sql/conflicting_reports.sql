-- Per (MMSI, time) sent more than once: rows, distinct full versions
-- (nulls equal) and whether the versions disagree.
WITH v AS (
    SELECT MMSI, TIMESTAMPUTC, count(*) AS copies
    FROM ais_reports
    GROUP BY MMSI, TIMESTAMPUTC, LATITUDE, LONGITUDE, h3_cell, SOG, COG, TRUEHEADING, ROT,
             NAVSTATUSCODE, SHIPANDCARGOTYPECODE, MAXDRAUGHT, DESTINATION
)
SELECT MMSI, TIMESTAMPUTC, sum(copies)::BIGINT AS rows, count(*) AS versions, count(*) > 1 AS conflict
FROM v GROUP BY MMSI, TIMESTAMPUTC HAVING sum(copies) > 1
