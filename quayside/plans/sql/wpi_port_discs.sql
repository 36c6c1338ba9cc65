-- A 64-sided disc of radius 500/111111 degrees around every port-index point;
-- vertex j at angle 2*pi*j/64, the last vertex equal to the first.
WITH p AS (
    SELECT world_port_index_number, geometry.parts[1][1][1].x AS x, geometry.parts[1][1][1].y AS y,
           500.0 / 111111.0 AS r
    FROM wpi_ports
)
SELECT world_port_index_number,
       {'type': 'Polygon',
        'parts': [[list_transform(range(0, 65), lambda j:
            CASE WHEN j = 64 THEN {'x': x + r, 'y': y}
                 ELSE {'x': x + r * cos(j * (2 * pi() / 64)), 'y': y + r * sin(j * (2 * pi() / 64))} END)]]} AS geometry
FROM p
