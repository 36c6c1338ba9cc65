-- Reports with the problems that hold for them, in a fixed order; exact
-- repeated rows once with how many copies were sent.
WITH g AS (SELECT *, count(*) AS copies FROM ais_reports GROUP BY ALL),
p AS (
    SELECT *, list_filter([
        CASE WHEN LATITUDE = 91 OR LONGITUDE = 181 THEN 'no_position' END,
        CASE WHEN (LATITUDE <> 91 AND (LATITUDE < -90 OR LATITUDE > 90)) OR (LONGITUDE <> 181 AND (LONGITUDE < -180 OR LONGITUDE > 180)) THEN 'bad_position' END,
        CASE WHEN SOG = 102.3 THEN 'no_speed' END,
        CASE WHEN COG = 360 THEN 'no_course' END,
        CASE WHEN TRUEHEADING = 511 THEN 'no_heading' END,
        CASE WHEN ROT IS NULL OR ROT = -128 THEN 'no_turn' END,
        CASE WHEN h3_cell IS NOT NULL AND h3_cell IS DISTINCT FROM (
            CASE WHEN round(LONGITUDE * 1e6) + 180000000 BETWEEN 0 AND 359999999 AND round(LATITUDE * 1e6) + 90000000 BETWEEN 0 AND 179999999
            THEN (CAST(round(LATITUDE * 1e6) AS BIGINT) + 90000000) // 500 * 720000 + (CAST(round(LONGITUDE * 1e6) AS BIGINT) + 180000000) // 500 END)
            THEN 'cell_mismatch' END,
        CASE WHEN SHIPANDCARGOTYPECODE IS NULL OR SHIPANDCARGOTYPECODE NOT BETWEEN 1 AND 99 THEN 'bad_type' END,
        CASE WHEN MMSI NOT BETWEEN 100000000 AND 999999999 OR MMSI = 123456789 THEN 'bad_mmsi' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM g
)
SELECT MMSI, TIMESTAMPUTC, LATITUDE, LONGITUDE, SOG, problems, copies FROM p WHERE len(problems) > 0
