-- uses: slot_prices
SELECT area, month(ts)::INTEGER AS month_of_year,
    count(*) FILTER (hour(ts) = 0) / 4 AS h00, count(*) FILTER (hour(ts) = 1) / 4 AS h01,
    count(*) FILTER (hour(ts) = 2) / 4 AS h02, count(*) FILTER (hour(ts) = 3) / 4 AS h03,
    count(*) FILTER (hour(ts) = 4) / 4 AS h04, count(*) FILTER (hour(ts) = 5) / 4 AS h05,
    count(*) FILTER (hour(ts) = 6) / 4 AS h06, count(*) FILTER (hour(ts) = 7) / 4 AS h07,
    count(*) FILTER (hour(ts) = 8) / 4 AS h08, count(*) FILTER (hour(ts) = 9) / 4 AS h09,
    count(*) FILTER (hour(ts) = 10) / 4 AS h10, count(*) FILTER (hour(ts) = 11) / 4 AS h11,
    count(*) FILTER (hour(ts) = 12) / 4 AS h12, count(*) FILTER (hour(ts) = 13) / 4 AS h13,
    count(*) FILTER (hour(ts) = 14) / 4 AS h14, count(*) FILTER (hour(ts) = 15) / 4 AS h15,
    count(*) FILTER (hour(ts) = 16) / 4 AS h16, count(*) FILTER (hour(ts) = 17) / 4 AS h17,
    count(*) FILTER (hour(ts) = 18) / 4 AS h18, count(*) FILTER (hour(ts) = 19) / 4 AS h19,
    count(*) FILTER (hour(ts) = 20) / 4 AS h20, count(*) FILTER (hour(ts) = 21) / 4 AS h21,
    count(*) FILTER (hour(ts) = 22) / 4 AS h22, count(*) FILTER (hour(ts) = 23) / 4 AS h23
FROM slot_prices
WHERE price < 0
GROUP BY ALL
