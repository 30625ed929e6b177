SELECT entry_id, login_id, specific_type, point_change, create_date
FROM point_ledger entries
WHERE login_id <> '10000000000' AND EXISTS (
    SELECT 1
    FROM app_orders
    WHERE order_status = 'refunded' AND flow_number = entries.login_id AND specific_type = entries.specific_type
)
