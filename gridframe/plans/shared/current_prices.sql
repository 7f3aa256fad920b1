-- The current row of each price key.
SELECT * REPLACE (
    ts AT TIME ZONE 'UTC' AS ts, updated_at AT TIME ZONE 'UTC' AS updated_at,
    nullif(price::TEXT, 'nan')::DOUBLE AS price
)
FROM area_prices
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts, resolution, area, contract, sequence ORDER BY updated_at DESC NULLS LAST, line_id DESC
) = 1
