WITH cleaned AS (
    SELECT
        *,
        CASE WHEN isfinite(site_time) THEN site_time END AS site,
        coalesce(trim(job_title, ' '), 'unknown') AS title
    FROM shoppers
)
SELECT
    shopper_id,
    CASE WHEN isfinite(app_time) AND app_time > 0 THEN app_time END AS app_time,
    CASE WHEN isfinite(age) THEN least(age, 100) END AS age,
    coalesce(site, avg(site) OVER ()) AS site_time,
    CASE tier WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'basic' END AS tier_name,
    title AS job_title,
    length(title)::INT AS title_length,
    CASE WHEN regexp_full_match(card_expiry[4:], '[0-9]{2}') THEN card_expiry[4:]::INT END AS expiry_year
FROM cleaned
