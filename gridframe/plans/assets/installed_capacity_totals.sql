-- uses: area_countries
SELECT year, country_code, area_type, technology, sum(installed_mw) AS installed_mw, count(DISTINCT area) AS areas
FROM installed_lines LEFT JOIN area_countries USING (area)
GROUP BY ALL
