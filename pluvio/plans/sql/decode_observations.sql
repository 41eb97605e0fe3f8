SELECT file_id, time, lat, lon, pr, year FROM obs
