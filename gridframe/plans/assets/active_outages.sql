-- uses: pieces_in_force
SELECT instance, asset, series_start, series_end, version, lower(outage_type) AS layer, area, available_mw, reason,
    updated_at
FROM pieces_in_force
