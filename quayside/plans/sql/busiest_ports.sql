-- The ten ports with the most distinct logged calls, ties by smaller id.
WITH d AS (SELECT DISTINCT * FROM call_records),
p AS (SELECT port_id, count(*) AS calls, count(DISTINCT MMSI) AS vessels FROM d GROUP BY port_id)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, port_id) AS INTEGER) AS rank, port_id, calls, vessels
FROM p QUALIFY rank <= 10
