SELECT
    CASE WHEN used IS NULL THEN 'coupon_only' WHEN coupons.coupon_id IS NULL THEN 'use_only' ELSE 'both' END
        AS match_kind,
    coalesce(coupons.coupon_id, user_discount_id) AS coupon_id,
    login_id,
    order_amount,
    create_time,
    coupon_scope
FROM (SELECT *, true AS used FROM coupon_uses) FULL JOIN coupons ON user_discount_id = coupons.coupon_id
