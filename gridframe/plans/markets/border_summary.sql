-- uses: slot_prices, border_sides
SELECT capacity.area, capacity.neighbour, capacity.direction, avg(capacity.mw) AS mean_capacity_mw,
    min(capacity.mw) AS min_capacity_mw, avg(flow.mw) AS mean_flow_mw, avg(home.price - abroad.price) AS mean_spread
FROM border_sides AS capacity
LEFT JOIN (SELECT * FROM border_sides WHERE feed = 'flow') AS flow USING (area, neighbour, direction, ts)
LEFT JOIN slot_prices AS home ON home.area = capacity.area AND home.ts = capacity.ts
LEFT JOIN slot_prices AS abroad ON abroad.area = capacity.neighbour AND abroad.ts = capacity.ts
WHERE capacity.feed = 'capacity' AND capacity.contract = 'Day-ahead' AND capacity.area <> capacity.neighbour
GROUP BY ALL
