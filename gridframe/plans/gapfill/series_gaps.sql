-- uses: current_prices
WITH prices AS (
    SELECT struct_pack(resolution, area, contract, sequence) AS series, ts, price, line_id,
        epoch(ts) - epoch(lag(ts) OVER (PARTITION BY resolution, area, contract, sequence ORDER BY ts)) AS distance
    FROM current_prices
), grids AS (
    SELECT series, min(ts) AS first_ts, max(ts) AS last_ts, greatest(1, round_even(median(distance), 0))::BIGINT AS step
    FROM prices
    GROUP BY series
    HAVING count(*) >= 3
), counted AS (
    SELECT grid.*, price, line_id, count(price) OVER (PARTITION BY grid.series ORDER BY grid.ts) AS observed_so_far
    FROM (SELECT series, step, unnest(generate_series(first_ts, last_ts, to_seconds(step))) AS ts FROM grids) AS grid
    LEFT JOIN prices ON prices.series IS NOT DISTINCT FROM grid.series AND prices.ts = grid.ts
)
SELECT series.resolution, series.area, series.contract, series.sequence, min(ts) AS gap_start, max(ts) AS gap_end,
    count(*) AS slots, step AS step_seconds, count(*) - count(line_id) AS missing_rows, count(*) <= 24 AS eligible
FROM counted
WHERE price IS NULL
GROUP BY series, step, observed_so_far
