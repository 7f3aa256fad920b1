-- uses: market_context
SELECT area, count(*) FILTER (price < 0) / 4 AS negative_hours,
    coalesce(sum(load_mw / 4) FILTER (price < 0), 0) AS consumed_mwh,
    100 * consumed_mwh / nullif(sum(load_mw / 4), 0) AS consumed_pct,
    avg(residual_mw) FILTER (price < 0) AS mean_residual_mw
FROM market_context
GROUP BY area
