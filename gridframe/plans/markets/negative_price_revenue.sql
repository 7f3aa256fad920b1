-- uses: slot_prices, current_generation
WITH energies AS (
    SELECT area, area_type, technology, resolution, time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
        avg(output_mw) * CASE resolution WHEN 'PT15M' THEN 0.25 WHEN 'PT30M' THEN 0.5 ELSE 1 END AS energy
    FROM current_generation
    WHERE output_mw IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
), totals AS (
    SELECT area, area_type, technology, sum(energy) AS energy_mwh, sum(energy * price) AS revenue,
        avg(price) AS mean_price
    FROM energies JOIN slot_prices USING (area, ts)
    WHERE price < 0
    GROUP BY ALL
)
SELECT area, area_type, technology,
    row_number() OVER (PARTITION BY area, area_type ORDER BY revenue, technology)::INTEGER AS position,
    energy_mwh, revenue, mean_price
FROM totals
WHERE energy_mwh > 0
QUALIFY position <= 20
