-- Prices of the main day-ahead auction in bidding zones.
-- uses: current_prices
SELECT *
FROM current_prices
WHERE area_type = 'BZN' AND (sequence IS NULL OR trim(sequence, ' ') = '' OR sequence = '1')
