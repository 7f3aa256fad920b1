-- uses: recent_hydro_area_rows, area_countries, registered_plants
SELECT area, country, lat, lon, ts AS snapshot_ts, sum(output_mw) FILTER (is_hydro) AS hydro_mw,
    sum(output_mw) FILTER (is_pumped) AS pumped_mw
FROM recent_hydro_area_rows
JOIN area_countries USING (area)
JOIN (SELECT country, avg(lat) AS lat, avg(lon) AS lon FROM registered_plants GROUP BY country)
    ON country = country_name
WHERE ts = last_hydro
GROUP BY ALL
