-- uses: slot_prices
SELECT area, dimension, bucket::INTEGER AS bucket, count(*) / 4 AS negative_hours, avg(price) AS mean_price,
    min(price) AS min_price
FROM (
    SELECT area, price, unnest(['month', 'hour', 'weekday']) AS dimension,
        unnest([year(ts) * 100 + month(ts), hour(ts), isodow(ts)]) AS bucket
    FROM slot_prices
    WHERE price < 0
)
GROUP BY ALL
