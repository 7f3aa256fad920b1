-- uses: tabular_lines
WITH projects AS (
    SELECT cell['OutAreaDisplayName'] AS out_area, cell['InAreaDisplayName'] AS in_area, cell['AssetCode'] AS asset,
        cell['AssetName'] AS name, TRY_CAST(cell['NewNTC[MW]'] AS DOUBLE) AS mw, cell['Status'] AS status
    FROM tabular_lines
    WHERE feed = 'grid_projects'
    QUALIFY row_number() OVER (
        PARTITION BY cell['DateTime(UTC)'], out_area, in_area, cell['ProjectType'], asset,
            cell['EstimatedCompletionDate']
        ORDER BY TRY_CAST(cell['UpdateTime(UTC)'] AS TIMESTAMP) DESC NULLS LAST, file_id DESC, line_no DESC
    ) = 1
), rankings AS (
    SELECT 'border' AS ranking, coalesce(out_area, '?') || ' -> ' || coalesce(in_area, '?') AS label, sum(mw) AS value
    FROM projects WHERE status = 'Active' GROUP BY ALL
    UNION ALL
    SELECT 'project', coalesce(name, asset), max(mw) FROM projects WHERE status = 'Active' GROUP BY ALL
    UNION ALL
    SELECT 'status', status, count(DISTINCT asset) FROM projects GROUP BY ALL
)
SELECT ranking, label,
    row_number() OVER (PARTITION BY ranking ORDER BY value DESC NULLS LAST, label)::INTEGER AS position,
    value
FROM rankings
QUALIFY position <= 15 OR ranking = 'status'
