-- The accepted lines of the load packages.
-- uses: tabular_lines
WITH lines AS (
    SELECT file_id, file_name, line_no,
        TRY_CAST(regexp_replace(cell['DateTime(UTC)'], '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)
            AT TIME ZONE 'UTC' AS ts,
        cell['ResolutionCode'] AS resolution, cell['AreaDisplayName'] AS area, cell['AreaTypeCode'] AS area_type,
        nullif(TRY_CAST(cell['TotalLoad[MW]'] AS DOUBLE), 'NaN') AS load_mw,
        TRY_CAST(cell['UpdateTime(UTC)'] AS TIMESTAMP) AS updated_at
    FROM tabular_lines
    WHERE feed = 'load_package' AND file_name ILIKE '%.csv'
)
SELECT * FROM lines WHERE COLUMNS(['ts', 'resolution', 'area', 'area_type', 'updated_at']) IS NOT NULL
