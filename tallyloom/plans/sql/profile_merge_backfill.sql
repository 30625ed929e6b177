WITH stored AS (
    SELECT
        login_id,
        last(email ORDER BY profile_id) FILTER (email IS NOT NULL) AS email,
        last(image ORDER BY profile_id) FILTER (image IS NOT NULL) AS own_image
    FROM user_profiles
    WHERE login_id IS NOT NULL
    GROUP BY 1
), patches AS (
    SELECT
        login_id,
        last(activity_image ORDER BY extra_id) FILTER (activity_image IS NOT NULL) AS activity_image,
        last(entrance_year ORDER BY extra_id) FILTER (entrance_year IS NOT NULL) AS entrance_year
    FROM extra_profiles
    WHERE login_id IS NOT NULL
    GROUP BY 1
)
SELECT
    login_id,
    email,
    coalesce(own_image, activity_image) AS image,
    activity_image,
    entrance_year,
    stored.login_id IS NULL AS inserted,
    own_image IS NULL AND activity_image IS NOT NULL AS backfilled
FROM stored FULL JOIN patches USING (login_id)
