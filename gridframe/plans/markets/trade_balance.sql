-- uses: border_sides
WITH instants AS (
    SELECT area, ts, coalesce(sum(mw) FILTER (direction = 'Import'), 0) AS inward,
        coalesce(sum(mw) FILTER (direction = 'Export'), 0) AS outward
    FROM border_sides
    WHERE feed = 'flow'
    GROUP BY ALL
)
SELECT area, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(inward) AS import_mw, avg(outward) AS export_mw,
    export_mw - import_mw AS net_export_mw, import_mw - export_mw AS net_position_mw
FROM instants
GROUP BY 1, 2
