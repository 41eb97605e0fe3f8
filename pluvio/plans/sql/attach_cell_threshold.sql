SELECT o.file_id, o.time, o.lat, o.lon, o.pr, c.threshold FROM obs o JOIN cq c USING (lat, lon)
