SELECT
    login_id,
    count(*) AS signin_count,
    count(DISTINCT create_date::DATE) AS signin_days,
    signin_days = 28 AS every_day
FROM point_ledger
WHERE specific_type = 1 AND login_id IS NOT NULL AND create_date::DATE BETWEEN DATE '2019-02-01' AND DATE '2019-02-28'
GROUP BY 1
HAVING count(*) >= 28
