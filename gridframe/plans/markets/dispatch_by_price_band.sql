-- uses: slot_prices, current_generation
WITH dispatch AS (
    SELECT area, area_type, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, sum(output_mw) FILTER (is_hydro) AS hydro,
        sum(output_mw) FILTER (is_pumped) AS pumped_out, sum(consumption_mw) FILTER (is_pumped) AS pumped_in,
        sum(output_mw) FILTER (is_battery) AS battery_out, sum(consumption_mw) FILTER (is_battery) AS battery_in
    FROM current_generation
    WHERE is_hydro OR is_battery
    GROUP BY 1, 2, 3
)
SELECT area, area_type,
    CASE WHEN price < 0 THEN 1 WHEN price < 25 THEN 2 WHEN price < 50 THEN 3 WHEN price < 100 THEN 4
         WHEN price < 200 THEN 5 ELSE 6 END AS band,
    count(*) AS slots, avg(coalesce(hydro, 0)) AS hydro_mw,
    avg(coalesce(pumped_out, 0)) AS pumped_discharge_mw, avg(coalesce(pumped_in, 0)) AS pumped_charge_mw,
    avg(coalesce(battery_out, 0)) AS battery_discharge_mw, avg(coalesce(battery_in, 0)) AS battery_charge_mw
FROM dispatch JOIN slot_prices USING (area, ts)
GROUP BY ALL
