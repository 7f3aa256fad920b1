-- uses: slot_prices
SELECT area,
    CASE WHEN price < -100 THEN 1 WHEN price < -50 THEN 2 WHEN price < 0 THEN 3 WHEN price < 25 THEN 4
         WHEN price < 50 THEN 5 ELSE 6 END AS band,
    count(*) / 4 AS hours, avg(price) AS mean_price
FROM slot_prices
GROUP BY ALL
