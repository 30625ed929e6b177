WITH attributed AS (
    SELECT
        coalesce(CASE WHEN json_valid(content_json) THEN content_json ->> '$.deviceMerchant' END, 'other') AS merchant,
        created_date::DATE AS order_day,
        abs(points) * 0.01 AS amount
    FROM app_orders
    WHERE specific_type = 4 AND order_type = 2 AND flow_number <> '10000000000'
        AND created_date::DATE BETWEEN DATE '2018-11-08' AND DATE '2019-02-28'
)
SELECT merchant, order_day, count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM attributed
GROUP BY GROUPING SETS ((merchant, order_day), (merchant))
