-- standalone
WITH per AS (
  SELECT workload, backend, CAST(cores AS INTEGER) AS cores, avg(seconds) AS seconds
  FROM run_log
  WHERE status = 'ok' AND seconds IS NOT NULL AND lower(CAST(seconds AS VARCHAR)) <> 'nan'
  GROUP BY workload, backend, CAST(cores AS INTEGER)
),
base AS (
  SELECT workload, backend, arg_min(seconds, cores) AS baseline, min(seconds) AS best
  FROM per GROUP BY workload, backend
)
SELECT p.workload, p.backend, p.cores, p.seconds,
       b.baseline / p.seconds AS speedup,
       b.baseline / p.seconds / p.cores AS efficiency,
       CAST(p.cores AS DOUBLE) AS ideal,
       p.seconds = b.best AS fastest
FROM per p JOIN base b USING (workload, backend)
