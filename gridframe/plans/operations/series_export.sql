-- uses: current_generation
SELECT ts, resolution, area, area_type, technology, output_mw
FROM current_generation
WHERE (technology ILIKE '%wind%' OR is_solar) AND area_type LIKE '%BZN%' AND output_mw IS NOT NULL
    AND ts BETWEEN TIMESTAMP '2024-10-01' AND TIMESTAMP '2024-11-04'
