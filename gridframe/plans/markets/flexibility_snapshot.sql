-- uses: recent_hydro_area_rows, main_types, day_ahead_rows
WITH last_load AS (
    SELECT area, ts AS load_ts, avg(load_mw) AS load_mw
    FROM current_load JOIN main_types USING (area, area_type)
    WHERE feed = 'actual' AND ts >= TIMESTAMP '2024-11-01 12:00:00'
    GROUP BY area, ts
    QUALIFY ts = max(ts) OVER (PARTITION BY area)
), last_price AS (
    SELECT area, avg(price) AS price
    FROM day_ahead_rows
    WHERE ts >= TIMESTAMP '2024-11-01 12:00:00'
    GROUP BY area, ts
    QUALIFY ts = max(ts) OVER (PARTITION BY area)
)
SELECT area, sum(output_mw) FILTER (is_pumped AND ts = last_pumped) AS pumped_output_mw,
    sum(consumption_mw) FILTER (is_pumped AND ts = last_pumped) AS pumping_mw,
    load_mw - coalesce(sum(output_mw) FILTER ((is_solar OR is_wind) AND ts = load_ts), 0) AS residual_mw, price
FROM recent_hydro_area_rows LEFT JOIN last_load USING (area) LEFT JOIN last_price USING (area)
WHERE last_hydro IS NOT NULL
GROUP BY area, load_mw, price
