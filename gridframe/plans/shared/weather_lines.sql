-- Every weather forecast line with its six indices.
WITH cleaned AS (
    SELECT * REPLACE (
        ts AT TIME ZONE 'UTC' AS ts, retrieved_at AT TIME ZONE 'UTC' AS retrieved_at,
        nullif(temperature_c::TEXT, 'nan')::DOUBLE AS temperature_c,
        nullif(wind_80m_ms::TEXT, 'nan')::DOUBLE AS wind_80m_ms,
        nullif(radiation_wm2::TEXT, 'nan')::DOUBLE AS radiation_wm2,
        nullif(precipitation_mm::TEXT, 'nan')::DOUBLE AS precipitation_mm,
        nullif(cloud_cover_pct::TEXT, 'nan')::DOUBLE AS cloud_cover_pct
    )
    FROM weather_forecasts
)
SELECT *,
    if(temperature_c > 18, 0, 18 - temperature_c) AS heating_degrees,
    if(temperature_c < 22, 0, temperature_c - 22) AS cooling_degrees,
    CASE WHEN radiation_wm2 < 0 THEN 0 WHEN radiation_wm2 > 1000 THEN 1 ELSE radiation_wm2 / 1000 END AS solar_index,
    CASE WHEN wind_80m_ms < 0 THEN 0 WHEN wind_80m_ms > 12 THEN 1 ELSE pow(wind_80m_ms / 12, 3) END AS wind_index,
    0.55 * wind_index + 0.45 * solar_index AS renewables_index,
    heating_degrees + 0.75 * cooling_degrees AS load_index
FROM cleaned
