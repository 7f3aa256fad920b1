-- uses: energy_weather_outlook
SELECT area, avg(temperature_c) AS mean_temperature_c, avg(price) AS mean_price, max(wind_80m_ms) AS peak_wind_80m_ms,
    max(radiation_wm2) AS peak_radiation_wm2, max(renewables_pct) AS peak_renewables_pct,
    sum(precipitation_mm) AS total_precipitation_mm
FROM energy_weather_outlook
GROUP BY area
