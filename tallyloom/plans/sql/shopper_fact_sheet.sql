SELECT
    count(*) AS row_count,
    sum(spend) AS total_spend,
    avg(spend) AS mean_spend,
    min(spend) AS min_spend,
    max(spend) AS max_spend,
    count(DISTINCT job_title) AS title_count,
    count(*) FILTER (holders = 1) AS single_title_count,
    count(*) FILTER (lower(job_title) LIKE '%chief%') AS chief_count,
    count(*) FILTER (card_expiry[4:] = '25') AS expiring_count
FROM (
    SELECT
        *,
        CASE WHEN isfinite(yearly_spend) THEN yearly_spend END AS spend,
        count(job_title) OVER (PARTITION BY job_title) AS holders
    FROM shoppers
)
