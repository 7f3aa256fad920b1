-- uses: neighbour_pairs
WITH days AS (
    SELECT area, neighbour, (ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin')::DATE AS local_day,
        if(count(mw) > 0, coalesce(avg(mw) FILTER (direction = 'Import'), 0), NULL) AS inward,
        if(count(mw) > 0, coalesce(avg(mw) FILTER (direction = 'Export'), 0), NULL) AS outward
    FROM border_sides JOIN neighbour_pairs USING (area, neighbour)
    WHERE feed = 'flow'
    GROUP BY 1, 2, 3
), changes AS (
    SELECT area, neighbour,
        max(inward) FILTER (local_day = DATE '2024-10-26') AS import_a_mw,
        max(inward) FILTER (local_day = DATE '2024-10-27') AS import_b_mw,
        max(outward) FILTER (local_day = DATE '2024-10-26') AS export_a_mw,
        max(outward) FILTER (local_day = DATE '2024-10-27') AS export_b_mw,
        import_b_mw - import_a_mw AS import_delta_mw, export_b_mw - export_a_mw AS export_delta_mw,
        export_delta_mw - import_delta_mw AS net_delta_mw
    FROM days
    GROUP BY area, neighbour
)
SELECT area, neighbour,
    row_number() OVER (
        PARTITION BY area ORDER BY round(abs(net_delta_mw), 9) DESC NULLS LAST, neighbour
    )::INTEGER AS position,
    * EXCLUDE (area, neighbour)
FROM changes
