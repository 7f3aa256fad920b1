-- uses: load_package_lines, current_load
SELECT ts, resolution, area, area_type, load_mw, updated_at,
    if(ts <= (SELECT max(ts) FROM current_load WHERE feed = 'actual'), 'upsert', 'insert') AS action
FROM load_package_lines
WHERE (updated_at > (SELECT max(updated_at) FROM current_load WHERE feed = 'actual')) IS NOT false
QUALIFY row_number() OVER (
    PARTITION BY ts, resolution, area, area_type ORDER BY file_id DESC, updated_at DESC, line_no DESC
) = 1
