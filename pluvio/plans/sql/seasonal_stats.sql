seasoned AS (
  SELECT lat, lon, pr,
         CASE WHEN month(time) IN (12, 1, 2) THEN 'DJF' WHEN month(time) IN (3, 4, 5) THEN 'MAM'
              WHEN month(time) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season
  FROM obs
),
cells AS (SELECT lat, lon, sum(pr) AS cell_total FROM obs GROUP BY lat, lon),
grid AS (
  SELECT c.lat, c.lon, c.cell_total, s.season
  FROM cells c CROSS JOIN (VALUES ('DJF'), ('MAM'), ('JJA'), ('SON')) s(season)
),
per_season AS (
  SELECT lat, lon, season, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation,
         count(pr) AS valid_days, sum(pr) AS total_precipitation
  FROM seasoned GROUP BY lat, lon, season
)
SELECT g.lat, g.lon, g.season, p.avg_precipitation, p.max_precipitation, coalesce(p.valid_days, 0) AS valid_days,
       p.total_precipitation,
       CASE WHEN g.cell_total <> 0 THEN p.total_precipitation / g.cell_total END AS share_of_total
FROM grid g LEFT JOIN per_season p USING (lat, lon, season)
