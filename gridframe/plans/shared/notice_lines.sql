-- Each outage notice line once.
SELECT DISTINCT * REPLACE (
    outage_start AT TIME ZONE 'UTC' AS outage_start, outage_end AT TIME ZONE 'UTC' AS outage_end,
    series_start AT TIME ZONE 'UTC' AS series_start, series_end AT TIME ZONE 'UTC' AS series_end,
    updated_at AT TIME ZONE 'UTC' AS updated_at, nullif(available_mw::TEXT, 'nan')::DOUBLE AS available_mw
)
FROM outage_notices
