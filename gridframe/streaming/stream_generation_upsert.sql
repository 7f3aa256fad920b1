-- uses: current_generation
SELECT ts, resolution, area, area_type, technology, output_mw, consumption_mw, updated_at, line_id
FROM current_generation
