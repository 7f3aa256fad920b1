-- uses: tabular_lines
WITH margins AS (
    SELECT TRY_CAST(cell['Year'] AS DOUBLE)::INTEGER AS year, cell['AreaDisplayName'] AS area,
        cell['AreaTypeCode'] AS area_type, nullif(TRY_CAST(cell['ForecastMargin[MW]'] AS DOUBLE), 'NaN') AS margin_mw,
        TRY_CAST(cell['UpdateTime(UTC)'] AS TIMESTAMP) AS updated_at
    FROM tabular_lines
    WHERE feed = 'forecast_margin' AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, area, area_type ORDER BY updated_at DESC NULLS LAST, file_id DESC, line_no DESC
    ) = 1
)
SELECT *, row_number() OVER (PARTITION BY year ORDER BY margin_mw DESC NULLS LAST, area, area_type)::INTEGER AS position
FROM margins
