-- uses: current_generation
SELECT area, area_type, technology, dimension, bucket::INTEGER AS bucket, avg(output_mw) AS mean_output_mw,
    avg(consumption_mw) AS mean_consumption_mw, avg(output_mw - coalesce(consumption_mw, 0)) AS mean_net_mw
FROM (
    SELECT *, unnest(['month', 'hour']) AS dimension, unnest([month(ts), hour(ts)]) AS bucket
    FROM current_generation
    WHERE is_hydro
)
GROUP BY ALL
