-- uses: slot_prices, main_slot_load, current_generation, trade_balance
WITH generation AS (
    SELECT * FROM current_generation JOIN main_types USING (area, area_type)
), renewables AS (
    SELECT area, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(coalesce(solar, 0)) AS solar_mw,
        avg(coalesce(wind, 0)) AS wind_mw
    FROM (
        SELECT area, ts, sum(output_mw) FILTER (is_solar) AS solar, sum(output_mw) FILTER (is_wind) AS wind
        FROM generation WHERE is_solar OR is_wind GROUP BY ALL
    )
    GROUP BY 1, 2
), stores AS (
    SELECT area, time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
        avg(coalesce(pumped_out, 0)) AS pumped_discharge_mw, avg(coalesce(pumped_in, 0)) AS pumped_charge_mw,
        avg(coalesce(battery_out, 0)) AS battery_discharge_mw, avg(coalesce(battery_in, 0)) AS battery_charge_mw
    FROM (
        SELECT area, ts,
            sum(output_mw) FILTER (is_pumped) AS pumped_out, sum(consumption_mw) FILTER (is_pumped) AS pumped_in,
            sum(output_mw) FILTER (is_battery) AS battery_out, sum(consumption_mw) FILTER (is_battery) AS battery_in
        FROM generation WHERE is_pumped OR is_battery GROUP BY ALL
    )
    GROUP BY 1, 2
)
SELECT area, ts, (ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin')::DATE AS local_day, price, load_mw, solar_mw,
    wind_mw, load_mw - coalesce(wind_mw, 0) - coalesce(solar_mw, 0) AS residual_mw, pumped_discharge_mw,
    pumped_charge_mw, battery_discharge_mw, battery_charge_mw, import_mw, export_mw, net_export_mw
FROM slot_prices
LEFT JOIN main_slot_load USING (area, ts)
LEFT JOIN renewables USING (area, ts)
LEFT JOIN stores USING (area, ts)
LEFT JOIN trade_balance USING (area, ts)
