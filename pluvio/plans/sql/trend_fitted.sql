SELECT p.series, p.year, p.observed, t.intercept + t.slope * p.year AS fitted
FROM pts p JOIN trend t USING (series)
