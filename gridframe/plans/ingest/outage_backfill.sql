-- uses: notice_lines
SELECT instance, version, asset, outage_start, outage_end, series_start, series_end, status, outage_type, area,
    technology, available_mw, reason, reason_text, updated_at
FROM notice_lines
QUALIFY row_number() OVER (
    PARTITION BY instance, version, asset, outage_start, outage_end, series_start, series_end, status, outage_type
    ORDER BY updated_at DESC, line_id DESC
) = 1
