-- Each actual load row with the generation and price at its time.
-- uses: current_generation, current_load, auction_means
WITH supply AS (
    SELECT area, area_type, ts, coalesce(sum(output_mw) FILTER (is_hydro), 0) AS hydro_mw,
        coalesce(sum(output_mw) FILTER (is_pumped), 0) AS pumped_output_mw,
        coalesce(sum(consumption_mw) FILTER (is_pumped), 0) AS pumping_mw,
        sum(output_mw) FILTER (is_solar OR is_wind) AS renewables
    FROM current_generation
    GROUP BY area, area_type, ts
)
SELECT area, area_type, ts, hydro_mw, pumped_output_mw, pumping_mw, load_mw,
    load_mw - coalesce(renewables, 0) AS residual_mw, price
FROM current_load
LEFT JOIN supply USING (area, area_type, ts)
LEFT JOIN (SELECT * FROM auction_means WHERE auction = 'main') USING (area, ts)
WHERE feed = 'actual'
