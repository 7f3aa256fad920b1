-- uses: neighbour_price_curves
SELECT area, neighbour, month_start, count(*) / 4 AS matched_hours,
    count(*) FILTER (home_price < 0) / 4 AS home_negative_hours,
    count(*) FILTER (neighbour_price < 0) / 4 AS neighbour_negative_hours,
    count(*) FILTER (home_price < 0 AND neighbour_price < 0) / 4 AS joint_negative_hours,
    avg(spread) AS mean_spread, min(spread) AS min_spread, max(spread) AS max_spread,
    100 * joint_negative_hours / nullif(home_negative_hours, 0) AS joint_pct,
    avg(spread) FILTER (home_price < 0) AS mean_spread_home_negative
FROM (SELECT *, unnest([date_trunc('month', ts)::DATE, NULL]) AS month_start FROM neighbour_price_curves)
GROUP BY area, neighbour, month_start
