-- Calls per port and non-null ship-type code.
SELECT port_id, SHIPANDCARGOTYPECODE, count(*) AS count
FROM call_records WHERE SHIPANDCARGOTYPECODE IS NOT NULL
GROUP BY ALL
