-- The current row of each load key.
SELECT * REPLACE (
    ts AT TIME ZONE 'UTC' AS ts, updated_at AT TIME ZONE 'UTC' AS updated_at,
    nullif(load_mw::TEXT, 'nan')::DOUBLE AS load_mw
)
FROM area_load
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts, resolution, feed, area, area_type ORDER BY updated_at DESC NULLS LAST, line_id DESC
) = 1
