-- uses: slot_prices, neighbour_pairs
WITH kept AS (
    SELECT side.*, price.ts AS slot
    FROM border_sides AS side
    JOIN neighbour_pairs USING (area, neighbour)
    JOIN slot_prices AS price ON price.area = side.area AND price.ts = time_bucket(INTERVAL 15 MINUTE, side.ts)
    WHERE price.price < 0
)
SELECT area, neighbour, direction, avg(flow.mw) AS mean_flow_mw, avg(capacity.mw) AS mean_capacity_mw,
    count(DISTINCT slot) / 4 AS negative_hours
FROM (SELECT * FROM kept WHERE feed = 'flow') AS flow
FULL JOIN (SELECT * FROM kept WHERE feed = 'capacity' AND contract = 'Day-ahead' AND ts = slot) AS capacity
    USING (area, neighbour, direction, slot)
GROUP BY ALL
