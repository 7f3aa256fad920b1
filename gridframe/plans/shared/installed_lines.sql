-- The current line of each installed capacity key.
-- uses: tabular_lines
SELECT TRY_CAST(cell['Year'] AS DOUBLE)::INTEGER AS year, cell['AreaDisplayName'] AS area,
    cell['AreaTypeCode'] AS area_type, cell['ProductionType'] AS technology,
    nullif(TRY_CAST(cell['AggregatedInstalledCapacity[MW]'] AS DOUBLE), 'NaN') AS installed_mw
FROM tabular_lines
WHERE feed = 'installed_capacity' AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY year, area, area_type, technology
    ORDER BY TRY_CAST(cell['UpdateTime(UTC)'] AS TIMESTAMP) DESC NULLS LAST, file_id DESC, line_no DESC
) = 1
