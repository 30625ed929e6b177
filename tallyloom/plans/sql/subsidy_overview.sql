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
), spent_coupons AS (
    SELECT create_time::DATE AS settle_date, *
    FROM coupon_uses JOIN coupons ON user_discount_id = coupon_id
    WHERE use_type = 2 AND coupon_scope = 'school' AND login_id <> '10000000000'
), discounts AS (
    SELECT settle_date, sum((10 - discount_name) * 0.1 * order_amount) AS discounted
    FROM spent_coupons WHERE discriminator = 'discount' GROUP BY 1
), vouchers AS (
    SELECT settle_date, sum(least(order_amount, deductible_amount)) FILTER (order_amount IS NOT NULL) AS redeemed
    FROM spent_coupons WHERE discriminator = 'deductible' GROUP BY 1
)
SELECT
    settle_date AS report_date,
    coalesce(spent, 0)::DECIMAL(18, 2) AS point_amount,
    coalesce(discounted, 0)::DECIMAL(20, 4) AS discount_amount,
    coalesce(redeemed, 0)::DECIMAL(18, 2) AS voucher_amount,
    coalesce(n, 0) AS order_count,
    coalesce(bought, 0)::DECIMAL(18, 2) AS order_total,
    (point_amount + discount_amount + voucher_amount)::DECIMAL(20, 4) AS subsidy_amount
FROM purchases
FULL JOIN point_spend USING (settle_date)
FULL JOIN discounts USING (settle_date)
FULL JOIN vouchers USING (settle_date)
WHERE settle_date BETWEEN DATE '2018-11-08' AND DATE '2019-02-28'
