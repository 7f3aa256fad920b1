-- uses: hydro_beside_load
SELECT area, area_type, date_trunc('hour', ts) AS ts, avg(hydro_mw) AS hydro_mw,
    avg(pumped_output_mw) AS pumped_output_mw, avg(pumping_mw) AS pumping_mw, avg(load_mw) AS load_mw,
    avg(residual_mw) AS residual_mw, avg(price) AS price
FROM hydro_beside_load
GROUP BY 1, 2, 3
