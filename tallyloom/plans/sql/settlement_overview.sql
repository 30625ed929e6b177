WITH purchases AS (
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
), cells AS (
    SELECT
        day(settle_date) AS day,
        unnest(['consumption_number', 'consumption_amount', 'top_up_amount', 'deduction_amount', 'elimination_amount'])
            AS measure,
        coalesce(unnest([n, bought, spent, deducted, coalesce(spent, 0) + coalesce(deducted, 0)]), 0)::DECIMAL(18, 2)
            AS amount
    FROM purchases FULL JOIN point_spend USING (settle_date) FULL JOIN deductions USING (settle_date)
    WHERE settle_date BETWEEN DATE '2019-02-01' AND DATE '2019-02-28'
), measures AS (
    SELECT
        unnest(['consumption_number', 'consumption_amount', 'top_up_amount', 'deduction_amount', 'elimination_amount'])
        AS measure
)
SELECT
    measure,
    max(amount) FILTER (day = 1) AS d01,
    max(amount) FILTER (day = 2) AS d02,
    max(amount) FILTER (day = 3) AS d03,
    max(amount) FILTER (day = 4) AS d04,
    max(amount) FILTER (day = 5) AS d05,
    max(amount) FILTER (day = 6) AS d06,
    max(amount) FILTER (day = 7) AS d07,
    max(amount) FILTER (day = 8) AS d08,
    max(amount) FILTER (day = 9) AS d09,
    max(amount) FILTER (day = 10) AS d10,
    max(amount) FILTER (day = 11) AS d11,
    max(amount) FILTER (day = 12) AS d12,
    max(amount) FILTER (day = 13) AS d13,
    max(amount) FILTER (day = 14) AS d14,
    max(amount) FILTER (day = 15) AS d15,
    max(amount) FILTER (day = 16) AS d16,
    max(amount) FILTER (day = 17) AS d17,
    max(amount) FILTER (day = 18) AS d18,
    max(amount) FILTER (day = 19) AS d19,
    max(amount) FILTER (day = 20) AS d20,
    max(amount) FILTER (day = 21) AS d21,
    max(amount) FILTER (day = 22) AS d22,
    max(amount) FILTER (day = 23) AS d23,
    max(amount) FILTER (day = 24) AS d24,
    max(amount) FILTER (day = 25) AS d25,
    max(amount) FILTER (day = 26) AS d26,
    max(amount) FILTER (day = 27) AS d27,
    max(amount) FILTER (day = 28) AS d28,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
FROM measures LEFT JOIN cells USING (measure)
GROUP BY 1
