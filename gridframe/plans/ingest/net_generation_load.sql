-- uses: current_generation
SELECT ts, resolution, area, area_type, technology,
    coalesce(nullif(trim(regexp_replace(lower(technology), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'value') AS column_name,
    coalesce(output_mw, 0) - coalesce(consumption_mw, 0) AS net_mw
FROM current_generation
