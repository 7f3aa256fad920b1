-- The current row of each flow and capacity key.
SELECT * REPLACE (
    ts AT TIME ZONE 'UTC' AS ts, updated_at AT TIME ZONE 'UTC' AS updated_at, nullif(mw::TEXT, 'nan')::DOUBLE AS mw
)
FROM border_series
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts, resolution, feed, out_area, in_area, contract ORDER BY updated_at DESC NULLS LAST, line_id DESC
) = 1
