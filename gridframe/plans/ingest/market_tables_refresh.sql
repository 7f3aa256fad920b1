WITH business_keys AS (
    SELECT 'area_generation' AS table_name, ts, max(updated_at) AS updated_at
    FROM area_generation GROUP BY ts, resolution, area, area_type, technology
    UNION ALL
    SELECT 'area_prices', ts, max(updated_at)
    FROM area_prices GROUP BY ts, resolution, area, contract, sequence
    UNION ALL
    SELECT 'area_load', ts, max(updated_at)
    FROM area_load GROUP BY ts, resolution, feed, area, area_type
    UNION ALL
    SELECT 'renewable_forecasts', ts, max(updated_at)
    FROM renewable_forecasts GROUP BY ts, resolution, area, area_type, technology
    UNION ALL
    SELECT 'border_series', ts, max(updated_at)
    FROM border_series GROUP BY ts, resolution, feed, out_area, in_area, contract
)
SELECT table_name, count(*) AS current_rows, min(ts) AS first_ts, max(ts) AS last_ts, max(updated_at) AS last_update
FROM business_keys
WHERE ts IS NOT NULL
GROUP BY table_name
