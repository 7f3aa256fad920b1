WITH cells AS (
    SELECT * REPLACE (round(lat, 2) AS lat, round(lon, 2) AS lon, ts AT TIME ZONE 'UTC' AS ts)
    FROM weather_grid
    WHERE (lat + lon + temp_k + wind_u_ms + wind_v_ms + radiation_acc_jm2 + precipitation_m)::TEXT <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY round(lat, 2), round(lon, 2), ts ORDER BY line_id DESC) = 1
)
SELECT lat, lon, ts, temp_k, sqrt(wind_u_ms * wind_u_ms + wind_v_ms * wind_v_ms) AS wind_speed_ms,
    if(hour(ts) = 0, 0,
        greatest(0, radiation_acc_jm2 - lag(radiation_acc_jm2) OVER (PARTITION BY lat, lon ORDER BY ts)))
        AS radiation_jm2,
    precipitation_m
FROM cells
