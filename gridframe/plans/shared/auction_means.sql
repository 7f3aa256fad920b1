-- The mean price of the main and the early auction per area and instant.
-- uses: day_ahead_rows
SELECT area, ts, 'main' AS auction, avg(price) AS price FROM day_ahead_rows WHERE price IS NOT NULL GROUP BY ALL
UNION ALL
SELECT area, ts, 'early', avg(price)
FROM current_prices
WHERE area_type = 'BZN' AND sequence = '2' AND price IS NOT NULL
GROUP BY ALL
