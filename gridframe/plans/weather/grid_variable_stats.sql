WITH readings AS (
    SELECT unnest(['temp_k', 'wind_u_ms', 'wind_v_ms', 'radiation_acc_jm2', 'precipitation_m']) AS variable,
        unnest([temp_k, wind_u_ms, wind_v_ms, radiation_acc_jm2, precipitation_m]) AS reading
    FROM (SELECT DISTINCT * FROM weather_grid)
)
SELECT variable, count(value) AS observations, min(value) AS min_value, avg(value) AS mean_value,
    max(value) AS max_value
FROM (SELECT variable, nullif(reading::TEXT, 'nan')::DOUBLE AS value FROM readings)
GROUP BY variable
