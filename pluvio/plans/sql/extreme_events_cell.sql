SELECT v.file_id, v.time, v.lat, v.lon, v.pr, v.year, c.threshold
FROM valid v JOIN cq c USING (lat, lon) WHERE v.pr > c.threshold
