-- The current row of each wind and solar forecast key.
SELECT * REPLACE (
    ts AT TIME ZONE 'UTC' AS ts, updated_at AT TIME ZONE 'UTC' AS updated_at,
    nullif(day_ahead_mw::TEXT, 'nan')::DOUBLE AS day_ahead_mw, nullif(intraday_mw::TEXT, 'nan')::DOUBLE AS intraday_mw,
    nullif(current_mw::TEXT, 'nan')::DOUBLE AS current_mw
)
FROM renewable_forecasts
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts, resolution, area, area_type, technology ORDER BY updated_at DESC NULLS LAST, line_id DESC
) = 1
