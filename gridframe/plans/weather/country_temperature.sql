-- uses: regional_weather
SELECT region_id AS country_code, date_trunc('day', ts)::TIMESTAMP AS ts, count(*) AS hours,
    avg(temp_k) - 273.15 AS mean_c, min(temp_k) - 273.15 AS min_c, max(temp_k) - 273.15 AS max_c
FROM regional_weather JOIN map_regions USING (region_id)
WHERE region_level = 0
GROUP BY 1, 2
