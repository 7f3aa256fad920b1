-- Each border row as both of its areas see it.
-- uses: current_borders
SELECT out_area AS area, in_area AS neighbour, 'Export' AS direction, feed, contract, ts, mw FROM current_borders
UNION ALL
SELECT in_area, out_area, 'Import', feed, contract, ts, mw FROM current_borders
