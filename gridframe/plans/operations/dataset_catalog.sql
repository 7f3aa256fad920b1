WITH stamps AS (
    SELECT 'area_generation' AS table_name, column_name, stamp FROM area_generation
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (ts, updated_at))
    UNION ALL
    SELECT 'area_prices' AS table_name, column_name, stamp FROM area_prices
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (ts, updated_at))
    UNION ALL
    SELECT 'area_load' AS table_name, column_name, stamp FROM area_load
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (ts, updated_at))
    UNION ALL
    SELECT 'renewable_forecasts' AS table_name, column_name, stamp FROM renewable_forecasts
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (ts, updated_at))
    UNION ALL
    SELECT 'border_series' AS table_name, column_name, stamp FROM border_series
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (ts, updated_at))
    UNION ALL
    SELECT 'outage_notices' AS table_name, column_name, stamp FROM outage_notices
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (outage_start, outage_end, series_start, series_end, updated_at))
    UNION ALL
    SELECT 'production_units' AS table_name, column_name, stamp FROM production_units
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (valid_start, valid_end, updated_at))
    UNION ALL
    SELECT 'weather_forecasts' AS table_name, column_name, stamp FROM weather_forecasts
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (retrieved_at, ts))
    UNION ALL
    SELECT 'weather_grid' AS table_name, column_name, stamp FROM weather_grid
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (ts))
    UNION ALL
    SELECT 'landed_files' AS table_name, column_name, stamp FROM landed_files
    UNPIVOT INCLUDE NULLS (stamp FOR column_name IN (window_start, window_end, fetched_at))
), spans AS (
    SELECT CASE WHEN table_name LIKE 'weather%' THEN 'weather' WHEN table_name = 'landed_files' THEN 'files'
                ELSE 'market' END AS dataset,
        table_name, column_name, min(stamp) AT TIME ZONE 'UTC' AS first_ts, max(stamp) AT TIME ZONE 'UTC' AS last_ts,
        count(*) AS row_count
    FROM stamps
    GROUP BY 1, 2, 3
), per_table AS (
    SELECT dataset, min(first_ts) AS first_ts, max(last_ts) AS last_ts, max(row_count) AS row_count
    FROM spans
    GROUP BY dataset, table_name
)
SELECT *, 1 AS table_count, row_count > 0 AS available FROM spans
UNION ALL
SELECT dataset, 'OVERALL', 'OVERALL', min(first_ts), max(last_ts), sum(row_count)::BIGINT, count(*)::INTEGER,
    sum(row_count) > 0
FROM per_table
GROUP BY dataset
