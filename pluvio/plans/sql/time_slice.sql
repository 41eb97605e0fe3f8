SELECT file_id, time, lat, lon, pr, year FROM obs
WHERE time IN (SELECT time FROM (SELECT DISTINCT time FROM obs) ORDER BY time LIMIT 365)
