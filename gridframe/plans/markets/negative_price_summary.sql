-- uses: slot_prices
WITH blocks AS (
    SELECT area, count(*) AS slots
    FROM (
        SELECT area, epoch(ts) - 900 * row_number() OVER (PARTITION BY area ORDER BY ts) AS block
        FROM slot_prices
        WHERE price < 0
    )
    GROUP BY area, block
)
SELECT area, count(*) / 4 AS priced_hours, count(*) FILTER (price < 0) / 4 AS negative_hours,
    100 * negative_hours / priced_hours AS negative_pct, min(price) AS min_price,
    avg(price) FILTER (price < 0) AS mean_negative_price,
    coalesce((SELECT max(slots) / 4 FROM blocks WHERE blocks.area = slot_prices.area), 0) AS longest_block_hours
FROM slot_prices
GROUP BY area
