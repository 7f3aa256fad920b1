-- uses: current_generation
SELECT area, area_type, technology, date_trunc('hour', ts) AS hour_start, avg(output_mw) AS mean_output_mw,
    count(output_mw) AS samples
FROM current_generation
GROUP BY ALL
