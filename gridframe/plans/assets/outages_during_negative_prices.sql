-- uses: notice_lines, slot_prices, main_types
WITH matches AS (
    SELECT notice.area, technology, coalesce(reason_text, reason, 'Unknown') AS cause,
        count(DISTINCT instance) AS instances, avg(available_mw) AS mean_available_mw,
        min(outage_start) AS first_start, max(outage_end) AS last_end
    FROM notice_lines AS notice
    LEFT JOIN main_types AS main ON main.area = notice.area
    JOIN slot_prices AS slot ON slot.area = notice.area AND slot.ts >= series_start AND slot.ts < series_end
    WHERE price < 0 AND notice.area_type IN ('BZN', main.area_type)
    GROUP BY ALL
)
SELECT area,
    row_number() OVER (
        PARTITION BY area
        ORDER BY instances DESC, round(mean_available_mw, 9) DESC NULLS LAST, technology NULLS LAST, cause
    )::INTEGER AS position,
    technology, cause AS reason, instances, mean_available_mw, first_start, last_end
FROM matches
QUALIFY position <= 25
