-- uses: border_sides, area_countries
SELECT side.area, coalesce(abroad.country_code, side.neighbour) AS country, time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
    coalesce(avg(mw) FILTER (direction = 'Import'), 0) - coalesce(avg(mw) FILTER (direction = 'Export'), 0)
        AS net_position_mw
FROM border_sides AS side
JOIN area_countries AS home ON home.area = side.area
JOIN area_countries AS abroad ON abroad.area = side.neighbour
WHERE feed = 'flow' AND mw IS NOT NULL AND coalesce(home.country_code, side.area) <> country
GROUP BY 1, 2, 3
