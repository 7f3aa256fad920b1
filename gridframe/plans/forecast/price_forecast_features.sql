-- uses: price_forecast_inputs
WITH clocked AS (
    SELECT *, ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin' AS clock FROM price_forecast_inputs
)
SELECT slot.* EXCLUDE (clock), one.price AS lag_1d, two.price AS lag_2d, seven.price AS lag_7d,
    list_avg([lag_1d, lag_2d, lag_7d]) AS lag_mean, lag_1d - lag_7d AS lag_spread,
    sin(2 * pi() * (hour(clock) + minute(clock) / 60) / 24) AS hour_sin,
    cos(2 * pi() * (hour(clock) + minute(clock) / 60) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(clock) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(clock) - 1) / 7) AS dow_cos,
    (isodow(clock) >= 6)::DOUBLE AS is_weekend
FROM clocked AS slot
LEFT JOIN price_forecast_inputs AS one ON one.area = slot.area AND one.ts = slot.ts - INTERVAL 24 HOUR
LEFT JOIN price_forecast_inputs AS two ON two.area = slot.area AND two.ts = slot.ts - INTERVAL 48 HOUR
LEFT JOIN price_forecast_inputs AS seven ON seven.area = slot.area AND seven.ts = slot.ts - INTERVAL 168 HOUR
