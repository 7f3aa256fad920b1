-- uses: load_package_lines, current_load
SELECT ts, resolution, area, area_type, load_mw, updated_at, file_id
FROM (
    SELECT *
    FROM load_package_lines
    WHERE CASE WHEN regexp_matches(file_name, '^\d{4}_\d\d_') THEN file_name[:7] >= '2024_09'
               WHEN regexp_matches(file_name, '^\d{4}_') THEN file_name[:4] > '2024' ELSE true END
    UNION ALL BY NAME
    SELECT * FROM current_load WHERE feed = 'actual'
)
QUALIFY row_number() OVER (
    PARTITION BY ts, resolution, area, area_type ORDER BY file_id DESC NULLS LAST, updated_at DESC, line_no DESC
) = 1
