SELECT count(threshold) AS cells, avg(threshold) AS mean_threshold FROM cq
