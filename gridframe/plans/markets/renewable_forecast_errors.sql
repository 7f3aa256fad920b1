-- uses: slot_prices, renewable_forecast_curves
SELECT area, area_type, technology, date_trunc('month', ts)::DATE AS month_start, count(*) AS slots,
    avg(day_ahead_mw - output_mw) AS day_ahead_error_mw, avg(intraday_mw - output_mw) AS intraday_error_mw,
    avg(current_mw - output_mw) AS current_error_mw
FROM renewable_forecast_curves JOIN slot_prices USING (area, ts)
WHERE price < 0 AND output_mw IS NOT NULL
GROUP BY ALL
