WITH documents AS (
    SELECT
        profile_id,
        login_id,
        login_id AS loginId,
        device_type AS deviceType,
        device_id AS deviceId,
        device_address AS deviceAddress,
        email,
        image,
        nick_name AS nickName,
        social_id AS socialId,
        sex,
        coalesce(phone_no, login_id) AS phoneNo,
        school_name AS schoolName,
        major,
        sign_ature AS signAture,
        weichat_image AS weichatImage,
        weichat_nick AS weichatNick,
        openid
    FROM user_profiles
    WHERE login_id IS NOT NULL
)
SELECT login_id, field_name, arg_max(field_value, profile_id) AS field_value
FROM (UNPIVOT documents ON COLUMNS(* EXCLUDE (profile_id, login_id)) INTO NAME field_name VALUE field_value)
GROUP BY 1, 2
