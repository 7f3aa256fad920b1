-- Areas with transfer capacity between them in the last two years.
-- uses: border_sides
SELECT DISTINCT area, neighbour
FROM border_sides
WHERE feed = 'capacity' AND area <> neighbour AND ts >= TIMESTAMP '2022-11-05 12:00:00'
