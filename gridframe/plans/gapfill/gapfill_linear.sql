-- uses: current_load
WITH actual AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY resolution, area, area_type ORDER BY ts)) AS distance
    FROM current_load
    WHERE feed = 'actual'
), grids AS (
    SELECT resolution, area, area_type, count(*) >= 3 AS has_grid,
        greatest(1, round_even(median(distance), 0))::BIGINT AS step,
        if(has_grid, generate_series(min(ts), max(ts), to_seconds(step)), list(ts)) AS times
    FROM actual
    GROUP BY resolution, area, area_type
), slots AS (
    SELECT *, if(load_mw IS NULL, NULL, {'second': epoch(ts), 'mw': load_mw}) AS seen
    FROM (SELECT * EXCLUDE (times), unnest(times) AS ts FROM grids)
    LEFT JOIN actual USING (resolution, area, area_type, ts)
), bracketed AS (
    SELECT *, max(seen) OVER (PARTITION BY resolution, area, area_type ORDER BY ts) AS a,
        min(seen) OVER (PARTITION BY resolution, area, area_type ORDER BY ts DESC) AS b
    FROM slots
), lines AS (
    SELECT *, if(has_grid AND seen IS NULL AND b.second - a.second <= 25 * step,
        a.mw + (b.mw - a.mw) * (epoch(ts) - a.second) / (b.second - a.second), NULL) AS line
    FROM bracketed
)
SELECT resolution, area, area_type, ts, coalesce(load_mw, line) AS load_mw, line_id IS NULL AS created_row,
    line IS NOT NULL AS filled
FROM lines
