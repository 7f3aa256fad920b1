-- uses: newest_weather
WITH kept AS (
    SELECT *,
        first(ts) OVER (
            PARTITION BY country_code, location_id ORDER BY abs(epoch(ts - TIMESTAMP '2024-11-04 12:40:00')), ts
        ) AS nearest_ts,
        coalesce(min(ts) FILTER (ts >= TIMESTAMP '2024-11-04 11:40:00') OVER country, max(ts) OVER country) AS map_ts
    FROM newest_weather
    WHERE is_used
    WINDOW country AS (PARTITION BY country_code)
)
SELECT country_code, location_id, nearest_ts, max(temperature_c) FILTER (ts = nearest_ts) AS nearest_temperature_c,
    map_ts, max(temperature_c) FILTER (ts = map_ts) AS map_temperature_c
FROM kept
GROUP BY ALL
