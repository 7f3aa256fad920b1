-- The mean actual load per area and quarter-hour, under the area's main type.
-- uses: current_load, main_types
SELECT area, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(load_mw) AS load_mw
FROM current_load JOIN main_types USING (area, area_type)
WHERE feed = 'actual'
GROUP BY 1, 2
