SELECT DISTINCT phone_number AS phone FROM app_orders WHERE phone_number IN (SELECT login_id FROM user_profiles)
