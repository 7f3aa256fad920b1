-- uses: availability_refresh
SELECT * FROM availability_refresh
