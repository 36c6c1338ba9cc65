-- Fraction of each ship category in the calls at port 16, over codes 1..99
-- with at least 500 calls.
WITH mix AS (
    SELECT SHIPANDCARGOTYPECODE,
           CASE WHEN SHIPANDCARGOTYPECODE BETWEEN 20 AND 29 THEN 'Wing in ground (WIG)'
                WHEN SHIPANDCARGOTYPECODE = 30 THEN 'Fishing'
                WHEN SHIPANDCARGOTYPECODE BETWEEN 31 AND 32 THEN 'Towing'
                WHEN SHIPANDCARGOTYPECODE BETWEEN 40 AND 49 THEN 'High speed craft'
                WHEN SHIPANDCARGOTYPECODE = 52 THEN 'Tug'
                WHEN SHIPANDCARGOTYPECODE BETWEEN 60 AND 69 THEN 'Passenger'
                WHEN SHIPANDCARGOTYPECODE BETWEEN 70 AND 79 THEN 'Cargo'
                WHEN SHIPANDCARGOTYPECODE BETWEEN 80 AND 89 THEN 'Tanker'
                ELSE 'Other' END AS label,
           count(*) AS count
    FROM call_records
    WHERE port_id = 16 AND SHIPANDCARGOTYPECODE IS NOT NULL
    GROUP BY SHIPANDCARGOTYPECODE
    HAVING SHIPANDCARGOTYPECODE BETWEEN 1 AND 99 AND count(*) >= 500
)
SELECT label, sum(count)::BIGINT AS count, sum(count) / sum(sum(count)) OVER () AS fraction
FROM mix
GROUP BY label
