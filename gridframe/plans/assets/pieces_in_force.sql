-- The last version of each piece of a notice, if it is active and not over.
-- uses: notice_lines
SELECT *
FROM notice_lines
QUALIFY row_number() OVER (
        PARTITION BY instance, asset, series_start, series_end ORDER BY version DESC, updated_at DESC, line_id DESC
    ) = 1
    AND status = 'Active' AND coalesce(series_end, outage_end) > TIMESTAMP '2024-11-04 12:00:00'
