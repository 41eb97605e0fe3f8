rows_t AS (
  SELECT o.lat, o.lon, o.year, o.pr, cq.threshold,
         date_diff('day', DATE '1970-01-01', CAST(o.time AS DATE)) AS d
  FROM obs o JOIN cq USING (lat, lon)
),
rolled AS (
  SELECT lat, lon, d,
         sum(pr) OVER (PARTITION BY lat, lon ORDER BY d RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS window_total
  FROM rows_t WHERE pr IS NOT NULL
),
rx5 AS (
  SELECT lat, lon, CAST(year(DATE '1970-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS year, max(window_total) AS rx5day
  FROM rolled GROUP BY lat, lon, year
),
per_year AS (
  SELECT lat, lon, year, count(pr) AS valid_days, count(*) FILTER (WHERE pr >= 1.0) AS wet_days,
         CASE WHEN count(pr) > 0 THEN coalesce(sum(pr) FILTER (WHERE pr >= 1.0), 0.0) END AS prcptot,
         max(pr) AS rx1day,
         count(*) FILTER (WHERE pr >= 10.0) AS r10mm, count(*) FILTER (WHERE pr >= 20.0) AS r20mm,
         CASE WHEN count(pr) > 0 THEN coalesce(sum(pr) FILTER (WHERE pr >= 1.0 AND pr > threshold), 0.0) END AS r95p
  FROM rows_t GROUP BY lat, lon, year
)
SELECT p.lat, p.lon, p.year, p.valid_days, p.wet_days, p.prcptot,
       CASE WHEN p.wet_days > 0 THEN p.prcptot / p.wet_days END AS sdii,
       p.rx1day, r.rx5day, p.r10mm, p.r20mm, p.r95p,
       CASE WHEN p.prcptot > 0 THEN p.r95p / p.prcptot END AS r95ptot
FROM per_year p LEFT JOIN rx5 r USING (lat, lon, year)
