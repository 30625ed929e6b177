SELECT
    job_title,
    tier,
    avg(yearly_spend) FILTER (signup_channel = 'app') AS app,
    avg(yearly_spend) FILTER (signup_channel = 'referral') AS referral,
    avg(yearly_spend) FILTER (signup_channel = 'store') AS store,
    avg(yearly_spend) FILTER (signup_channel = 'web') AS web
FROM shoppers
WHERE isfinite(yearly_spend) AND job_title IS NOT NULL AND tier IS NOT NULL
    AND signup_channel IN ('app', 'referral', 'store', 'web')
GROUP BY 1, 2
