-- uses: active_outages, asset_reference
WITH spine AS (
    SELECT *, unnest(['planned', 'forced', 'combined']) AS layer
    FROM (
        SELECT asset, installed_mw,
            unnest(range(TIMESTAMP '2024-11-04 12:00:00', TIMESTAMP '2024-11-05 12:00:00', INTERVAL 1 HOUR))
                AS hour_start
        FROM asset_reference
    )
), pieces AS (
    SELECT asset, layer AS kind, available_mw AS left_mw, reason,
        coalesce(series_start, '-infinity') AS starts, coalesce(series_end, 'infinity') AS ends
    FROM active_outages
    WHERE starts < ends
), hours AS (
    SELECT spine.asset, hour_start, layer,
        count(*) FILTER (kind = layer OR (layer = 'combined' AND kind IN ('planned', 'forced'))) AS outages,
        installed_mw, coalesce(min(left_mw) FILTER (kind = layer OR layer = 'combined'), installed_mw) AS available_mw,
        string_agg(DISTINCT reason, '; ' ORDER BY reason) AS reasons
    FROM spine
    LEFT JOIN pieces ON pieces.asset = spine.asset AND starts < hour_start + INTERVAL 1 HOUR AND ends > hour_start
    GROUP BY spine.asset, hour_start, layer, installed_mw
)
SELECT * EXCLUDE (reasons), greatest(coalesce(installed_mw, 0) - coalesce(available_mw, 0), 0) AS unavailable_mw,
    if(installed_mw > 0, available_mw / installed_mw, NULL) AS ratio,
    CASE WHEN ratio IS NULL THEN 'unknown' WHEN available_mw <= 0 THEN 'red'
         WHEN available_mw < installed_mw - greatest(1, installed_mw * 0.01) THEN 'yellow' ELSE 'green' END AS status,
    reasons
FROM hours
