SELECT v.file_id, v.time, v.lat, v.lon, v.pr, v.year, g.threshold FROM valid v CROSS JOIN gq g WHERE v.pr > g.threshold
