-- uses: market_context
SELECT area, local_day, count(*) / 4 AS priced_hours, count(*) FILTER (price < 0) / 4 AS negative_hours,
    min(price) AS min_price, avg(price) AS mean_price, avg(load_mw) AS mean_load_mw,
    avg(solar_mw + wind_mw) AS mean_renewables_mw, avg(residual_mw) AS mean_residual_mw,
    avg(net_export_mw) AS mean_net_export_mw
FROM market_context
GROUP BY ALL
