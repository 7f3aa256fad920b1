-- uses: reanalysis_grid_load
WITH edges AS (
    SELECT region_id, a.lon::DECIMAL(12, 7) AS x1, a.lat::DECIMAL(12, 7) AS y1, b.lon::DECIMAL(12, 7) AS x2,
        b.lat::DECIMAL(12, 7) AS y2
    FROM (
        SELECT region_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT region_id, unnest(rings) AS ring FROM map_regions)
    )
), tested AS (
    SELECT *, sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) AS side
    FROM (SELECT DISTINCT lat, lon, lon::DECIMAL(12, 7) AS x, lat::DECIMAL(12, 7) AS y FROM reanalysis_grid_load)
    JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
), members AS (
    SELECT region_id, lat, lon
    FROM tested
    GROUP BY region_id, lat, lon
    HAVING count(*) FILTER ((y1 <= y AND y < y2 AND side > 0) OR (y2 <= y AND y < y1 AND side < 0)) % 2 = 1
        AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT region_id, ts, count(*) AS cells, avg(temp_k) AS temp_k, avg(wind_speed_ms) AS wind_speed_ms,
    avg(radiation_jm2) AS radiation_jm2, avg(precipitation_m) AS precipitation_m
FROM reanalysis_grid_load JOIN members USING (lat, lon)
GROUP BY ALL
