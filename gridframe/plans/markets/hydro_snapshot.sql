-- uses: recent_hydro_area_rows, installed_hydro
SELECT area, recent.area_type, ts AS snapshot_ts, sum(output_mw) FILTER (is_hydro) AS hydro_mw,
    sum(output_mw) AS total_mw, installed_mw, 100 * hydro_mw / nullif(total_mw, 0) AS share_pct,
    100 * hydro_mw / nullif(installed_mw, 0) AS utilisation_pct
FROM recent_hydro_area_rows AS recent LEFT JOIN installed_hydro USING (area)
WHERE ts = last_hydro
GROUP BY area, recent.area_type, ts, installed_mw
