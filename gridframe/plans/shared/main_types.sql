-- The area type under which each area's load is analysed.
-- uses: current_load
SELECT area, area_type
FROM current_load
WHERE feed = 'actual' AND ts >= TIMESTAMP '2022-11-05 12:00:00'
GROUP BY area, area_type
QUALIFY row_number() OVER (
    PARTITION BY area
    ORDER BY CASE WHEN area_type = 'BZN' THEN 0 WHEN area_type LIKE '%BZN%' THEN 1 WHEN area_type LIKE '%CTA%' THEN 2
                  WHEN area_type LIKE '%CTY%' THEN 3 ELSE 4 END, max(ts) DESC, area_type
) = 1
