-- uses: gapfill_linear
SELECT * FROM gapfill_linear
