-- uses: auction_means, current_load, current_forecasts, country_weather, area_countries
WITH known AS (
    SELECT *
    FROM (
        SELECT area, ts, if(auction = 'main', 'price', 'early_price') AS name, price AS value FROM auction_means
        UNION ALL
        SELECT area, ts, 'load_mw', avg(load_mw) FROM current_load WHERE feed = 'day_ahead' GROUP BY ALL
        UNION ALL
        SELECT area, ts, 'solar_mw', sum(if(technology = 'Solar', coalesce(day_ahead_mw, current_mw, 0), 0))
        FROM current_forecasts GROUP BY ALL
        UNION ALL
        SELECT area, ts, 'wind_mw',
            sum(if(technology IN ('Wind Onshore', 'Wind Offshore'), coalesce(day_ahead_mw, current_mw, 0), 0))
        FROM current_forecasts GROUP BY ALL
        UNION ALL
        SELECT area, ts, name, value
        FROM country_weather UNPIVOT (
            value FOR name IN (
                temperature_c, wind_80m_ms, radiation_wm2, solar_index, wind_index, renewables_index, load_index
            )
        )
        JOIN area_countries USING (country_code)
    )
    WHERE value IS NOT NULL AND ts >= TIMESTAMP '2024-08-26 23:00:00' AND ts < TIMESTAMP '2024-11-05 23:00:00'
), slots AS (
    SELECT area, min(ts) AS first_price,
        unnest(range(TIMESTAMP '2024-08-26 23:00:00', TIMESTAMP '2024-11-05 23:00:00', INTERVAL 15 MINUTE)) AS slot
    FROM known
    WHERE name = 'price'
    GROUP BY area
)
SELECT slots.area, slot AS ts,
    arg_max(value, near.ts) FILTER (name = 'price') AS price,
    arg_max(value, near.ts) FILTER (name = 'early_price') AS early_price,
    arg_max(value, near.ts) FILTER (name = 'load_mw') AS load_mw,
    arg_max(value, near.ts) FILTER (name = 'solar_mw') AS solar_mw,
    arg_max(value, near.ts) FILTER (name = 'wind_mw') AS wind_mw,
    arg_max(value, near.ts) FILTER (name = 'temperature_c') AS temperature_c,
    arg_max(value, near.ts) FILTER (name = 'wind_80m_ms') AS wind_80m_ms,
    arg_max(value, near.ts) FILTER (name = 'radiation_wm2') AS radiation_wm2,
    arg_max(value, near.ts) FILTER (name = 'solar_index') AS solar_index,
    arg_max(value, near.ts) FILTER (name = 'wind_index') AS wind_index,
    arg_max(value, near.ts) FILTER (name = 'renewables_index') AS renewables_index,
    arg_max(value, near.ts) FILTER (name = 'load_index') AS load_index
FROM slots
LEFT JOIN (SELECT *, unnest([ts::DATE, ts::DATE + 1]) AS day FROM known) AS near
    ON near.area = slots.area AND near.day = slot::DATE AND near.ts BETWEEN slot - INTERVAL 45 MINUTE AND slot
WHERE slot >= first_price
GROUP BY slots.area, slot
