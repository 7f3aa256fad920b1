WITH codes AS (
    SELECT 'outage_notices' AS dataset, map_code AS code FROM outage_notices
    UNION SELECT 'weather_forecasts', site.country_code FROM weather_forecasts
), boxes AS (
    SELECT dataset, min(point.lon) AS west, min(point.lat) AS south, max(point.lon) AS east, max(point.lat) AS north
    FROM (SELECT dataset, unnest(flatten(rings)) AS point FROM codes JOIN map_regions ON region_id = code)
    GROUP BY dataset
)
SELECT dataset, code, name AS region_name,
    row_number() OVER (PARTITION BY dataset ORDER BY name IS NULL, code)::INTEGER AS position, west, south, east, north
FROM codes LEFT JOIN map_regions ON region_id = code LEFT JOIN boxes USING (dataset)
WHERE code IS NOT NULL
