-- uses: auction_means
WITH earlier AS (
    SELECT area, ts, max(price) FILTER (auction = 'main') AS main, max(price) FILTER (auction = 'early') AS early
    FROM auction_means
    WHERE ts < TIMESTAMP '2024-11-04 23:00:00'
    GROUP BY ALL
), latest AS (
    SELECT area, main - early AS spread
    FROM earlier
    WHERE main IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area, early IS NULL ORDER BY ts DESC) <= 5376
), measured AS (
    SELECT area, coalesce(quantile_cont(spread, [0.1, 0.25, 0.5, 0.75, 0.9]), [0, 0, 0, 0, 0]) AS offsets,
        count(spread) AS pairs
    FROM latest
    GROUP BY area
)
SELECT area, unnest([10, 25, 50, 75, 90]) AS quantile_pct, unnest(offsets) AS band_offset, pairs FROM measured
