-- uses: slot_prices, neighbour_pairs
SELECT pair.area, pair.neighbour, home.ts, home.price AS home_price, abroad.price AS neighbour_price,
    home.price - abroad.price AS spread
FROM neighbour_pairs AS pair
JOIN slot_prices AS home ON home.area = pair.area
JOIN slot_prices AS abroad ON abroad.area = pair.neighbour AND abroad.ts = home.ts
