SELECT order_id, (abs(points) * 0.01)::DECIMAL(18, 2) AS amount, content_json, created_date::DATE AS order_day
FROM app_orders
WHERE specific_type = 4 AND order_type = 2 AND flow_number <> '10000000000'
    AND created_date::DATE BETWEEN DATE '2018-11-08' AND DATE '2019-02-28'
