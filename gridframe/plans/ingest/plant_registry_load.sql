-- uses: registered_plants
SELECT * EXCLUDE (line_id) FROM registered_plants
