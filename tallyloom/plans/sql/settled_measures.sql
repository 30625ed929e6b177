-- The daily settlement without its run-time stamps.
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2018-11-08', DATE '2019-02-28', INTERVAL 1 DAY))::DATE AS settle_date
), purchases AS (
    SELECT created_date::DATE AS settle_date, count(*) AS n, abs(sum(points)) * 0.01 AS bought
    FROM app_orders
    WHERE specific_type = 4 AND order_type = 2 AND flow_number <> '10000000000'
    GROUP BY 1
), point_spend AS (
    SELECT create_date::DATE AS settle_date, abs(sum(point_change)) * 0.01 AS spent
    FROM point_ledger
    WHERE entry_type = 2 AND long_describe = '智能校园' AND short_describe LIKE '抵扣%' AND login_id <> '10000000000'
    GROUP BY 1
), deductions AS (
    SELECT create_time::DATE AS settle_date, sum(reduce_amount) AS deducted
    FROM coupon_uses JOIN coupons ON user_discount_id = coupon_id
    WHERE use_type = 2 AND coupon_scope = 'school'
    GROUP BY 1
)
SELECT
    settle_date,
    coalesce(n, 0) AS consumption_number,
    coalesce(bought, 0)::DECIMAL(18, 2) AS consumption_amount,
    coalesce(spent, 0)::DECIMAL(18, 2) AS top_up_amount,
    coalesce(deducted, 0)::DECIMAL(18, 2) AS deduction_amount,
    (coalesce(spent, 0) + coalesce(deducted, 0))::DECIMAL(18, 2) AS elimination_amount
FROM calendar
LEFT JOIN purchases USING (settle_date)
LEFT JOIN point_spend USING (settle_date)
LEFT JOIN deductions USING (settle_date)
