SELECT a.file_id, a.time, a.lat, a.lon, a.pr, a.year, a.pr IS NOT NULL AS valid
FROM all_obs a JOIN files f USING (file_id)
WHERE f.file_year BETWEEN 2012 AND 2021
