-- uses: newest_weather
SELECT country_code, ts, count(*) AS locations, max(retrieved_at) AS retrieved_at,
    sum(temperature_c * weight) / nullif(sum(weight), 0) AS temperature_c,
    sum(wind_80m_ms * weight) / nullif(sum(weight), 0) AS wind_80m_ms,
    sum(radiation_wm2 * weight) / nullif(sum(weight), 0) AS radiation_wm2,
    sum(precipitation_mm * weight) / nullif(sum(weight), 0) AS precipitation_mm,
    sum(cloud_cover_pct * weight) / nullif(sum(weight), 0) AS cloud_cover_pct,
    sum(heating_degrees * weight) / nullif(sum(weight), 0) AS heating_degrees,
    sum(cooling_degrees * weight) / nullif(sum(weight), 0) AS cooling_degrees,
    sum(solar_index * weight) / nullif(sum(weight), 0) AS solar_index,
    sum(wind_index * weight) / nullif(sum(weight), 0) AS wind_index,
    sum(renewables_index * weight) / nullif(sum(weight), 0) AS renewables_index,
    sum(load_index * weight) / nullif(sum(weight), 0) AS load_index
FROM (SELECT *, coalesce(nullif(site.weight::TEXT, 'nan')::DOUBLE, 0) AS weight FROM newest_weather WHERE is_used)
GROUP BY country_code, ts
