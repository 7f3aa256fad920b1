-- uses: registered_plants
WITH owned AS (
    SELECT *
    FROM (
        SELECT line_id, source_id, lat, lon, unnest(list_concat(
            regexp_extract_all(eic_code, '''([^'']*)''', 1),
            regexp_extract_all(regexp_extract(project_id, '''TSO'': *\{([^}]*)\}', 1), '''([^'']*)''', 1)
        )) AS asset
        FROM registered_plants
    )
    WHERE lower(asset) <> 'nan'
), claims AS (
    SELECT *, false AS inherited FROM owned
    UNION ALL
    SELECT owned.line_id, source_id, lat, lon, unnest(child_assets), true FROM owned JOIN production_units USING (asset)
)
SELECT asset, source_id, lat, lon, inherited
FROM claims
WHERE asset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY line_id, inherited) = 1
