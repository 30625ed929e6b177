SELECT
    tier,
    signup_channel,
    count(*) AS row_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END ** 2 AS r_squared
FROM (SELECT tier, signup_channel, membership_years AS x, yearly_spend AS y FROM shoppers)
WHERE isfinite(x) AND isfinite(y) AND tier IS NOT NULL AND signup_channel IS NOT NULL
GROUP BY 1, 2
