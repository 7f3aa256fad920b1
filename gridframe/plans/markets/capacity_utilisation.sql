-- uses: border_sides
SELECT area, direction, time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
    sum(mw) FILTER (feed = 'capacity' AND contract = 'Day-ahead' AND area <> neighbour) AS capacity_mw,
    coalesce(sum(mw) FILTER (feed = 'flow'), 0) AS flow_mw, 100 * flow_mw / capacity_mw AS utilisation_pct
FROM border_sides
GROUP BY 1, 2, 3
HAVING capacity_mw <> 0
