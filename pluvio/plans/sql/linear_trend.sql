SELECT series, n, slope, intercept, r, r2, p_value, stderr FROM trend
