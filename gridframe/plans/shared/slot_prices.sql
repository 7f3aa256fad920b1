-- The day-ahead price per area and quarter-hour.
-- uses: day_ahead_rows
SELECT area, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(price) AS price
FROM day_ahead_rows
WHERE price IS NOT NULL
GROUP BY 1, 2
