-- uses: pieces_in_force, asset_locations, area_countries
WITH notice AS (
    SELECT *
    FROM pieces_in_force
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY updated_at DESC, line_id DESC) = 1
), unit AS (
    SELECT *
    FROM production_units
    QUALIFY row_number() OVER (
        PARTITION BY asset ORDER BY coalesce(valid_end, valid_start) DESC, updated_at DESC, line_id DESC
    ) = 1
), manual AS (
    SELECT cell['asset'] AS asset, cell
    FROM tabular_lines
    WHERE feed = 'asset_overrides'
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY file_id DESC, line_no DESC) = 1
), described AS (
    SELECT notice.asset,
        coalesce(cell['name'], notice.asset_name, plant.name, unit.name) AS name,
        coalesce(notice.technology, unit.technology, plant.fuel) AS technology,
        coalesce(cell['installed_mw']::DOUBLE, nullif(unit.installed_mw::TEXT, 'nan')::DOUBLE, plant.capacity_mw)
            AS installed_mw,
        coalesce(cell['country'], plant.country, home.country_name, region.name, notice.map_code) AS country,
        coalesce(cell['lat']::DOUBLE, place.lat) AS lat,
        coalesce(cell['lon']::DOUBLE, place.lon) AS lon
    FROM notice
    LEFT JOIN unit ON unit.asset = notice.asset
    LEFT JOIN manual ON manual.asset = notice.asset
    LEFT JOIN asset_locations AS place ON place.asset = notice.asset
    LEFT JOIN registered_plants AS plant ON plant.source_id = place.source_id AND NOT place.inherited
    LEFT JOIN area_countries AS home ON home.area = notice.area
    LEFT JOIN map_regions AS region ON region.region_id = notice.map_code AND region.region_level = 0
)
SELECT *, if(lat IS NULL OR lon IS NULL, 'unknown', 'exact') AS location_tag FROM described
