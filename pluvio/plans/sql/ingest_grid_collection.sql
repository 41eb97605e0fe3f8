SELECT o.file_id, o.time, o.lat, o.lon, o.pr, o.year
FROM obs o JOIN files f USING (file_id)
WHERE f.file_year BETWEEN 2012 AND 2021
