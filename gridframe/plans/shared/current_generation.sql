-- The current row of each generation key, with the groups that its technology belongs to.
SELECT * REPLACE (
        ts AT TIME ZONE 'UTC' AS ts, updated_at AT TIME ZONE 'UTC' AS updated_at,
        nullif(output_mw::TEXT, 'nan')::DOUBLE AS output_mw,
        nullif(consumption_mw::TEXT, 'nan')::DOUBLE AS consumption_mw
    ),
    technology = 'Solar' AS is_solar,
    technology IN ('Wind Onshore', 'Wind Offshore') AS is_wind,
    technology IN ('Hydro Pumped Storage', 'Hydro Run-of-river and poundage', 'Hydro Water Reservoir') AS is_hydro,
    technology = 'Hydro Pumped Storage' AS is_pumped,
    technology ILIKE '%battery%' AS is_battery
FROM area_generation
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts, resolution, area, area_type, technology ORDER BY updated_at DESC NULLS LAST, line_id DESC
) = 1
