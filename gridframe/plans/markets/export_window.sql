-- uses: day_ahead_rows, border_sides
WITH latest AS (
    SELECT area, price
    FROM day_ahead_rows
    WHERE ts >= TIMESTAMP '2024-11-01 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY ts DESC, line_id DESC) = 1
), capacities AS (
    SELECT area, neighbour, coalesce(avg(coming) FILTER (direction = 'Export'), 0) AS export_capacity_mw,
        coalesce(avg(coming) FILTER (direction = 'Import'), 0) AS import_capacity_mw
    FROM (
        SELECT *, if(contract = 'Day-ahead' AND ts > '2024-11-04 12:00:00' AND ts <= '2024-11-05 12:00:00', mw, NULL)
            AS coming
        FROM border_sides
        WHERE feed = 'capacity' AND area <> neighbour AND ts >= TIMESTAMP '2024-10-05 12:00:00'
    )
    GROUP BY area, neighbour
)
SELECT capacities.area, neighbour, home.price AS home_price, abroad.price AS neighbour_price,
    home.price - abroad.price AS spread, export_capacity_mw, import_capacity_mw
FROM capacities
JOIN latest AS home ON home.area = capacities.area
JOIN latest AS abroad ON abroad.area = capacities.neighbour
