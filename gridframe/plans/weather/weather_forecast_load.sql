-- uses: weather_lines
SELECT location_id, model, retrieved_at, ts, heating_degrees, cooling_degrees, solar_index, wind_index,
    renewables_index, load_index,
    CASE weather_code
        WHEN 0 THEN 'No cloud'
        WHEN 1 THEN 'Few clouds'
        WHEN 2 THEN 'Scattered to broken cloud'
        WHEN 3 THEN 'Full cloud cover'
        WHEN 45 THEN 'Fog without rime'
        WHEN 48 THEN 'Fog that deposits rime'
        WHEN 51 THEN 'Drizzle, weak'
        WHEN 53 THEN 'Drizzle, medium'
        WHEN 55 THEN 'Drizzle, strong'
        WHEN 56 THEN 'Drizzle that freezes, weak'
        WHEN 57 THEN 'Drizzle that freezes, medium or strong'
        WHEN 61 THEN 'Steady rain, weak'
        WHEN 63 THEN 'Steady rain, medium'
        WHEN 65 THEN 'Steady rain, strong'
        WHEN 66 THEN 'Rain that freezes, weak'
        WHEN 67 THEN 'Rain that freezes, medium or strong'
        WHEN 71 THEN 'Steady snowfall, weak'
        WHEN 73 THEN 'Steady snowfall, medium'
        WHEN 75 THEN 'Steady snowfall, strong'
        WHEN 77 THEN 'Granular snow'
        WHEN 80 THEN 'Showery rain, weak'
        WHEN 81 THEN 'Showery rain, medium or strong'
        WHEN 82 THEN 'Showery rain, torrential'
        WHEN 85 THEN 'Showery snow, weak'
        WHEN 86 THEN 'Showery snow, medium or strong'
        WHEN 95 THEN 'Thunder without hail, weak or medium'
        WHEN 96 THEN 'Thunder and hail, weak or medium'
        WHEN 99 THEN 'Thunder and hail, strong'
        ELSE if(weather_code IS NULL, NULL, 'Unknown')
    END AS weather_label
FROM weather_lines
QUALIFY row_number() OVER (PARTITION BY location_id, model, retrieved_at, ts ORDER BY line_id DESC) = 1
