SELECT
    shopper_id,
    lower(job_title) LIKE '%chief%' AS is_chief,
    CASE WHEN isfinite(age) THEN age WHEN tier = 1 THEN 37 WHEN tier = 2 THEN 29 ELSE 24 END AS filled_age,
    NOT coalesce(isfinite(age), false) AS age_imputed
FROM shoppers
