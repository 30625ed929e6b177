WITH requests AS (
    SELECT extra_id, login_id, entrance_year, NOT regexp_matches(entrance_year, '[0-9]') AS is_bad
    FROM extra_profiles WHERE login_id IS NOT NULL
), first_run AS (
    SELECT *, min(extra_id) FILTER (is_bad) OVER (PARTITION BY login_id) AS first_stop FROM requests
), second_run AS (
    SELECT *, min(extra_id) FILTER (is_bad AND NOT (extra_id = first_stop AND entrance_year = ''))
        OVER (PARTITION BY login_id) AS second_stop
    FROM first_run
)
SELECT extra_id, login_id,
    CASE WHEN extra_id = second_stop THEN 'refused' WHEN extra_id > second_stop THEN 'held'
        ELSE 'delivered' END AS outcome,
    CASE extra_id WHEN first_stop THEN 1 WHEN second_stop THEN 2 END AS refused_run,
    CASE WHEN extra_id >= second_stop THEN NULL WHEN extra_id >= first_stop THEN 2 ELSE 1 END AS delivered_run,
    CASE WHEN extra_id >= second_stop THEN NULL
        ELSE row_number() OVER (PARTITION BY login_id ORDER BY extra_id) END AS arrival_no,
    CASE WHEN extra_id > second_stop THEN second_stop END AS blocked_by
FROM second_run
