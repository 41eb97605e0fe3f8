st AS (SELECT lat, lon, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation FROM valid GROUP BY lat, lon),
cells AS (SELECT * FROM st),
pairs AS (
  SELECT c.lat, c.lon, p.place_id, p.address,
         12742.0 * asin(sqrt(least(pow(sin((radians(p.lat) - radians(c.lat)) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin((radians(p.lon) - radians(c.lon)) / 2), 2), 1.0))) AS d
  FROM cells c CROSS JOIN places p
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY d, place_id) AS rn FROM pairs WHERE d <= 20
)
SELECT  c.lat, c.lon, c.avg_precipitation, c.max_precipitation, r.place_id,
       CASE WHEN r.lat IS NULL THEN 'Not found' ELSE r.address END AS location
FROM cells c LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (lat, lon)
