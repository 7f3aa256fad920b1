-- uses: slot_prices, main_slot_load, current_generation, border_sides
WITH supply AS (
    SELECT area, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, sum(output_mw) FILTER (is_solar OR is_wind) AS renewables,
        sum(coalesce(consumption_mw, 0)) FILTER (is_pumped OR is_battery) AS charge
    FROM current_generation JOIN main_types USING (area, area_type)
    GROUP BY 1, 2
), trade AS (
    SELECT area, time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
        sum(coalesce(if(direction = 'Export', mw, -mw), 0)) AS net_export
    FROM border_sides
    WHERE feed = 'flow'
    GROUP BY 1, 2
)
SELECT area, date_trunc('month', ts)::DATE AS month_start, count(*) / 4 AS negative_hours,
    coalesce(sum(load_mw / 4), 0) AS consumed_mwh, avg(load_mw) AS mean_load_mw,
    avg(coalesce(renewables, 0)) AS mean_renewables_mw, avg(load_mw - coalesce(renewables, 0)) AS mean_residual_mw,
    avg(charge) AS mean_charge_mw, avg(net_export) AS mean_net_export_mw
FROM slot_prices
LEFT JOIN main_slot_load USING (area, ts)
LEFT JOIN supply USING (area, ts)
LEFT JOIN trade USING (area, ts)
WHERE price < 0
GROUP BY ALL
