f AS (SELECT p.series, p.year, p.observed, t.intercept + t.slope * p.year AS fitted FROM pts p JOIN trend t USING (series))
SELECT series, year, observed, fitted, observed - fitted AS residual,
       least(observed, fitted) AS band_low, greatest(observed, fitted) AS band_high
FROM f
