-- The last three days of generation, under the area type that each area reports its hydro output for.
-- uses: current_generation
WITH hydro_types AS (
    SELECT area, area_type
    FROM current_generation
    WHERE is_hydro AND ts >= TIMESTAMP '2024-10-05 12:00:00'
    GROUP BY area, area_type
    QUALIFY row_number() OVER (
        PARTITION BY area
        ORDER BY CASE WHEN area_type LIKE '%BZN%' THEN 1 WHEN area_type LIKE '%CTA%' THEN 2
                      WHEN area_type LIKE '%CTY%' THEN 3 ELSE 4 END, max(ts) DESC, area_type
    ) = 1
)
SELECT *, max(ts) FILTER (is_hydro) OVER (PARTITION BY area) AS last_hydro,
    max(ts) FILTER (is_pumped) OVER (PARTITION BY area) AS last_pumped
FROM current_generation JOIN hydro_types USING (area, area_type)
WHERE ts >= TIMESTAMP '2024-11-01 12:00:00'
