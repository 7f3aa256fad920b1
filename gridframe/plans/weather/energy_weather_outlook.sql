-- uses: country_weather, area_directory, current_forecasts, auction_means
WITH demand AS (
    SELECT area, area_type AS main_type, ts, avg(load_mw) AS load_mw
    FROM current_load
    WHERE feed = 'day_ahead'
    GROUP BY ALL
), supply AS (
    SELECT area, area_type AS main_type, ts,
        sum(current_mw) FILTER (technology IN ('Wind Onshore', 'Wind Offshore')) AS wind_mw,
        sum(current_mw) FILTER (technology = 'Solar') AS solar_mw
    FROM current_forecasts
    GROUP BY ALL
)
SELECT area, ts, temperature_c, wind_80m_ms, radiation_wm2, precipitation_mm, 100 * renewables_index AS renewables_pct,
    load_mw, wind_mw, solar_mw, price
FROM area_directory
JOIN country_weather USING (country_code)
LEFT JOIN demand USING (area, main_type, ts)
LEFT JOIN supply USING (area, main_type, ts)
LEFT JOIN (SELECT * FROM auction_means WHERE auction = 'main') USING (area, ts)
WHERE ts BETWEEN TIMESTAMP '2024-11-04 12:00:00' AND TIMESTAMP '2024-11-05 12:00:00'
