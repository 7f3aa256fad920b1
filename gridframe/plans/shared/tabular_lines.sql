-- The data lines of landed tables that use no quoting, each as a map from header to text.
WITH files AS (
    SELECT file_id, feed, file_name, if(feed = 'asset_overrides', ',', chr(9)) AS separator,
        string_split(replace(replace(try(decode(content)), chr(65279), ''), chr(13), ''), chr(10)) AS lines
    FROM landed_files
    WHERE feed IN (
        'load_package', 'installed_capacity', 'forecast_margin', 'grid_projects', 'capacity_use', 'asset_overrides'
    )
), numbered AS (
    SELECT file_id, feed, file_name, string_split(lines[1], separator) AS header,
        string_split(unnest(lines), separator) AS cells, generate_subscripts(lines, 1) AS line_no
    FROM files
    WHERE lines[1] NOT ILIKE '<html%'
)
SELECT file_id, feed, file_name, line_no, map(header, [nullif(cell, '') FOR cell IN cells]) AS cell
FROM numbered
WHERE line_no > 1 AND len(cells) = len(header)
