-- uses: current_load
SELECT resolution, area, area_type, local_day, count(*) AS pairs, avg(abs(error)) AS mae_mw,
    sqrt(avg(error * error)) AS rmse_mw, avg(error) AS bias_mw,
    100 * avg(abs(error / actual_mw)) FILTER (abs(actual_mw) > 1e-12) AS mape_pct
FROM (
    SELECT resolution, area, area_type, (ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin')::DATE AS local_day,
        forecast.load_mw - actual.load_mw AS error, actual.load_mw AS actual_mw
    FROM current_load forecast JOIN current_load actual USING (resolution, area, area_type, ts)
    WHERE forecast.feed = 'day_ahead' AND actual.feed = 'actual'
        AND forecast.load_mw IS NOT NULL AND actual.load_mw IS NOT NULL
)
GROUP BY resolution, area, area_type, ROLLUP (local_day)
