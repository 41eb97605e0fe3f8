SELECT count(*) AS rows, count(pr) AS valid_rows FROM obs
