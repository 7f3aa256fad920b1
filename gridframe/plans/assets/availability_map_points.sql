-- uses: availability_refresh
WITH hours AS (
    SELECT * FROM availability_refresh JOIN (SELECT * EXCLUDE (installed_mw) FROM asset_reference) USING (asset)
), pooled AS (
    SELECT country, hour_start, layer, count(DISTINCT asset) AS assets, sum(installed_mw) AS installed,
        sum(available_mw) AS available, sum(unavailable_mw) AS unavailable
    FROM hours
    WHERE location_tag <> 'exact'
    GROUP BY ALL
)
SELECT 'plant' AS display_mode, asset AS location_id, hour_start, layer, lat, lon, 1::BIGINT AS assets, installed_mw,
    available_mw, unavailable_mw, status
FROM hours
WHERE location_tag = 'exact'
UNION ALL
SELECT 'country_centroid_aggregate', country, hour_start, layer, lat, lon, assets, installed, available, unavailable,
    CASE WHEN coalesce(installed, 0) <= 0 THEN 'unknown' WHEN available <= 0 THEN 'red'
         WHEN available < installed - greatest(1, installed * 0.01) THEN 'yellow' ELSE 'green' END
FROM pooled
JOIN (SELECT country, avg(lat) AS lat, avg(lon) AS lon FROM registered_plants GROUP BY country) USING (country)
