-- The newest vintage per location and valid time.
-- uses: weather_lines
SELECT *, site.country_code AS country_code, site.enabled AND site.country_code IS NOT NULL AS is_used
FROM weather_lines
QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY retrieved_at DESC, line_id DESC) = 1
