SELECT CAST(0.95 AS DOUBLE) AS q, count(pr) AS n, quantile_cont(pr, 0.95) AS threshold FROM valid
