-- uses: current_generation, current_forecasts
WITH measured AS (
    SELECT area, area_type, technology, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(output_mw) AS output_mw
    FROM current_generation
    GROUP BY 1, 2, 3, 4
), expected AS (
    SELECT area, area_type, technology, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(day_ahead_mw) AS day_ahead_mw,
        avg(intraday_mw) AS intraday_mw, avg(current_mw) AS current_mw
    FROM current_forecasts
    GROUP BY 1, 2, 3, 4
)
SELECT *
FROM measured FULL JOIN expected USING (area, area_type, technology, ts)
WHERE technology IN ('Solar', 'Wind Onshore', 'Wind Offshore')
