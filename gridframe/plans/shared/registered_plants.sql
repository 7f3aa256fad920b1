-- The first located row of each plant.
SELECT * REPLACE (
    nullif(capacity_mw::TEXT, 'nan')::DOUBLE AS capacity_mw, nullif(year_in::TEXT, 'nan')::DOUBLE AS year_in
)
FROM power_plants
WHERE lat::TEXT <> 'nan' AND lon::TEXT <> 'nan'
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY line_id) = 1
