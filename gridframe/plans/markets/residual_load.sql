-- uses: current_load, current_generation, trade_balance
WITH demand AS (
    SELECT area, area_type, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(load_mw) AS load_mw
    FROM current_load
    WHERE feed = 'actual' AND load_mw IS NOT NULL
    GROUP BY 1, 2, 3
), supply AS (
    SELECT area, area_type, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(coalesce(sun, 0)) AS solar,
        avg(coalesce(land, 0)) AS onshore, avg(coalesce(sea, 0)) AS offshore
    FROM (
        SELECT area, area_type, ts, sum(output_mw) FILTER (is_solar) AS sun,
            sum(output_mw) FILTER (technology = 'Wind Onshore') AS land,
            sum(output_mw) FILTER (technology = 'Wind Offshore') AS sea
        FROM current_generation WHERE is_solar OR is_wind GROUP BY ALL
    )
    GROUP BY 1, 2, 3
)
SELECT area, area_type, ts, load_mw, coalesce(solar, 0) AS solar_mw, coalesce(onshore, 0) AS onshore_mw,
    coalesce(offshore, 0) AS offshore_mw, load_mw - solar_mw - onshore_mw - offshore_mw AS residual_mw,
    greatest(residual_mw, 0) AS floored_mw, residual_mw + coalesce(net_export_mw, 0) AS with_exports_mw
FROM demand
LEFT JOIN supply USING (area, area_type, ts)
LEFT JOIN trade_balance USING (area, ts)
