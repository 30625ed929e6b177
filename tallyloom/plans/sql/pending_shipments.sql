WITH products AS (
    SELECT *, unnest(CASE WHEN len(sku_nos) > 0 THEN generate_series(1, len(sku_nos)) ELSE [0] END)::INT AS sku_position
    FROM app_orders
    WHERE specific_type = 28 AND created_date::DATE BETWEEN DATE '2019-02-01' AND DATE '2019-02-28'
)
SELECT
    order_id,
    sku_position,
    coalesce(order_no, '') AS order_no,
    json_object('orderNo', coalesce(order_no, ''))::VARCHAR AS request
FROM products
WHERE order_status = 'wait_seller_send_goods'
