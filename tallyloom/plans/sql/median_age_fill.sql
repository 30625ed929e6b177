SELECT shopper_id, tier, coalesce(known, median(known) OVER (PARTITION BY tier)) AS age, known IS NULL AS age_imputed
FROM (SELECT *, CASE WHEN isfinite(age) THEN age END AS known FROM shoppers)
