-- uses: current_generation
SELECT area, area_type, time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
    if(is_pumped, 'Pumped Storage ', 'Battery ') || activity AS metric, avg(mw) AS value
FROM (
    SELECT *, unnest(['Discharge', 'Charge']) AS activity, unnest([output_mw, -consumption_mw]) AS mw
    FROM current_generation
    WHERE is_pumped OR is_battery
)
WHERE mw IS NOT NULL
GROUP BY 1, 2, 3, 4
