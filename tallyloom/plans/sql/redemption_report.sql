WITH products AS (
    SELECT *, unnest(CASE WHEN len(sku_nos) > 0 THEN generate_series(1, len(sku_nos)) ELSE [0] END)::INT AS sku_position
    FROM app_orders
    WHERE specific_type = 28 AND created_date::DATE BETWEEN DATE '2019-02-01' AND DATE '2019-02-28'
), addresses AS (
    SELECT * FROM extra_profiles QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY extra_id) = 1
)
SELECT
    order_id,
    sku_position,
    coalesce(order_no, '') AS order_no,
    coalesce(flow_number, '') AS login_id,
    CASE sku_nos[sku_position]
        WHEN 'promo_points_200' THEN '200 points'
        WHEN 'promo_wash_voucher' THEN 'Laundry voucher'
        WHEN 'promo_speaker' THEN 'Speaker'
        ELSE coalesce(sku_nos[sku_position], '')
    END AS product,
    CASE order_status
        WHEN 'wait_seller_send_goods' THEN 'awaiting shipment'
        WHEN 'trade_finished' THEN 'finished'
        ELSE coalesce(order_status, '')
    END AS order_status,
    coalesce(delivery_name, '') AS delivery_name,
    coalesce(delivery_phone, '') AS delivery_phone,
    coalesce(delivery_address, '') AS delivery_address
FROM products LEFT JOIN addresses ON flow_number = addresses.login_id AND addresses.delivery_name IS NOT NULL
