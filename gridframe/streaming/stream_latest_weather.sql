-- uses: newest_weather
SELECT location_id, ts, model, retrieved_at, temperature_c, wind_80m_ms, radiation_wm2 FROM newest_weather
