-- uses: load_package_lines, current_load
SELECT ts, resolution, area, area_type, line.load_mw, line.updated_at, held.feed IS NOT NULL AS replaced
FROM load_package_lines AS line
LEFT JOIN (SELECT * FROM current_load WHERE feed = 'actual') AS held USING (ts, resolution, area, area_type)
WHERE file_name[:7] IN ('2024_07', '2024_08', '2024_09', '2024_10')
    AND (line.updated_at <= (SELECT max(updated_at) FROM current_load WHERE feed = 'actual')) IS NOT false
QUALIFY row_number() OVER (
    PARTITION BY ts, resolution, area, area_type ORDER BY file_id DESC, line.updated_at DESC, line_no DESC
) = 1
