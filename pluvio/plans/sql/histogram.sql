hv AS (SELECT pr FROM valid),
rng AS (
  SELECT CASE WHEN min(pr) = max(pr) THEN min(pr) - 0.5 ELSE min(pr) END AS lo,
         CASE WHEN min(pr) = max(pr) THEN max(pr) + 0.5 ELSE max(pr) END AS hi
  FROM hv
),
b0 AS (SELECT h.pr, r.lo, r.hi, (r.hi - r.lo) / 60 AS w,
              least(CAST(floor((h.pr - r.lo) * (60 / (r.hi - r.lo))) AS INTEGER), 59) AS g FROM hv h CROSS JOIN rng r),
b1 AS (SELECT pr, lo, hi, w, CASE WHEN pr < lo + g * w THEN g - 1 ELSE g END AS g FROM b0),
b2 AS (SELECT CASE WHEN g < 59 AND pr >= lo + (g + 1) * w THEN g + 1 ELSE g END AS bin FROM b1),
counts AS (SELECT bin, count(*) AS n FROM b2 GROUP BY bin)
SELECT CAST(i.i AS INTEGER) AS bin, r.lo + i.i * ((r.hi - r.lo) / 60) AS lower,
       CASE WHEN i.i = 59 THEN r.hi ELSE r.lo + (i.i + 1) * ((r.hi - r.lo) / 60) END AS upper,
       coalesce(c.n, 0) AS n, (SELECT threshold FROM gq) AS marker
FROM rng r CROSS JOIN range(60) i(i) LEFT JOIN counts c ON c.bin = i.i
WHERE r.lo IS NOT NULL
