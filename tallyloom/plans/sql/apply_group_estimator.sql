SELECT login_id, count(*) AS value_count, stddev_pop(point_change) AS estimate
FROM point_ledger
WHERE login_id IS NOT NULL AND point_change IS NOT NULL
GROUP BY 1
