SELECT CAST(row_number() OVER (ORDER BY time, lat, lon, file_id) AS INTEGER) AS rank, file_id, time, lat, lon, pr
FROM (SELECT * FROM valid ORDER BY time, lat, lon, file_id LIMIT 5)
