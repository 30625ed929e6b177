WITH kept AS (
    SELECT
        *,
        list_sort(list(DISTINCT sex) OVER ())[2:] AS sexes,
        list_sort(list(DISTINCT signup_channel) OVER ())[2:] AS channels
    FROM shoppers
    WHERE sex IS NOT NULL AND signup_channel IS NOT NULL
        AND isfinite(session_length) AND isfinite(app_time) AND isfinite(site_time) AND isfinite(membership_years)
)
SELECT
    shopper_id,
    clicked_ad,
    [
        CASE WHEN isfinite(age) THEN age WHEN tier = 1 THEN 37 WHEN tier = 2 THEN 29 ELSE 24 END,
        session_length, app_time, site_time, membership_years
    ] || [(value = sex)::DOUBLE FOR value IN sexes] || [(value = signup_channel)::DOUBLE FOR value IN channels]
        AS features
FROM kept
