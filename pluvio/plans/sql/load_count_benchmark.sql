SELECT y.year, coalesce(c.n, 0) AS valid_count
FROM (SELECT DISTINCT CAST(year AS INTEGER) AS year FROM grid_files) y
LEFT JOIN (SELECT year, count(*) AS n FROM valid GROUP BY year) c USING (year)
