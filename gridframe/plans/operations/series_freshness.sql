-- uses: current_generation, current_prices, current_load, current_forecasts, current_borders
SELECT table_name, area, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts, max(updated_at) AS last_update,
    epoch(TIMESTAMP '2024-11-04 12:00:00' - last_update) / 3600 AS age_hours,
    greatest(last_ts - INTERVAL 14 DAY, TIMESTAMP '2014-01-01') AS resume_from
FROM (
    SELECT 'area_generation' AS table_name, area, ts, updated_at FROM current_generation
    UNION ALL SELECT 'area_prices', area, ts, updated_at FROM current_prices
    UNION ALL SELECT 'area_load', area, ts, updated_at FROM current_load
    UNION ALL SELECT 'renewable_forecasts', area, ts, updated_at FROM current_forecasts
    UNION ALL SELECT 'border_series', out_area, ts, updated_at FROM current_borders
)
GROUP BY table_name, area
