-- The country of every area label in the tables.
-- uses: installed_lines
WITH labels AS (
    SELECT area FROM area_prices UNION SELECT area FROM area_load UNION SELECT area FROM area_generation
    UNION SELECT out_area FROM border_series UNION SELECT in_area FROM border_series
    UNION SELECT area FROM outage_notices UNION SELECT area FROM installed_lines
), coded AS (
    SELECT area, coalesce(
        (SELECT min(region_id) FROM map_regions WHERE region_level = 0 AND list_contains(area_aliases, area)),
        nullif(regexp_extract(area, '^([A-Z]{2})($|[-(])', 1), ''),
        nullif(regexp_extract(area, '\(([A-Z]{2})\)$', 1), '')
    ) AS country_code
    FROM labels
)
SELECT area, coded.country_code, region.name AS country_name
FROM coded LEFT JOIN map_regions AS region ON region.region_id = coded.country_code AND region.region_level = 0
