SELECT *, count(*) AS copies
FROM (
    SELECT 'ledger' AS origin, login_id, create_date AS happened_at, point_change AS points, NULL AS order_amount
    FROM point_ledger
    UNION ALL
    SELECT 'order', flow_number, created_date, points, NULL FROM app_orders
    UNION ALL
    SELECT 'coupon', login_id, create_time, NULL, order_amount FROM coupon_uses
)
GROUP BY ALL
