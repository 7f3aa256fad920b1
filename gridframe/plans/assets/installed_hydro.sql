-- uses: installed_lines
WITH years AS (
    SELECT area, area_type, year, max(installed_mw) FILTER (technology = 'Hydro Pumped Storage') AS pumped_mw,
        max(installed_mw) FILTER (technology = 'Hydro Run-of-river and poundage') AS river_mw,
        max(installed_mw) FILTER (technology = 'Hydro Water Reservoir') AS reservoir_mw,
        sum(installed_mw) AS installed_mw
    FROM installed_lines
    WHERE technology IN ('Hydro Pumped Storage', 'Hydro Run-of-river and poundage', 'Hydro Water Reservoir')
    GROUP BY area, area_type, year
    QUALIFY row_number() OVER (
        PARTITION BY area
        ORDER BY CASE WHEN area_type LIKE '%BZN%' THEN 1 WHEN area_type LIKE '%CTA%' THEN 2
                      WHEN area_type LIKE '%CTY%' THEN 3 ELSE 4 END, year DESC, area_type
    ) = 1
)
SELECT *, row_number() OVER (ORDER BY installed_mw DESC NULLS LAST, area) <= 20 AS in_top_20 FROM years
