-- uses: current_prices, main_types, area_countries
WITH priced AS (
    SELECT area, bool_or(area_type = 'BZN') AS is_zone
    FROM current_prices
    WHERE ts >= TIMESTAMP '2022-11-05 12:00:00'
    GROUP BY area
)
SELECT area, country_code, country_name, area_type AS main_type, area_type IS NOT NULL AND is_zone IS true AS has_both
FROM priced FULL JOIN main_types USING (area) JOIN area_countries USING (area)
