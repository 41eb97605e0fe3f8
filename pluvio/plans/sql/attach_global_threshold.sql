SELECT v.file_id, v.time, v.lat, v.lon, v.pr, g.threshold FROM valid v CROSS JOIN gq g
