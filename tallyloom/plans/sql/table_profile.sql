WITH counts AS (
    SELECT column_name, v, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM user_profiles) ON COLUMNS(*) INTO NAME column_name VALUE v)
    GROUP BY 1, 2
)
SELECT
    column_name,
    CASE column_name WHEN 'profile_id' THEN 'bigint' ELSE 'string' END AS type_name,
    coalesce(sum(n), 0)::BIGINT AS present_count,
    (SELECT count(*) FROM user_profiles) - present_count AS null_count,
    count(v) AS distinct_count,
    first(v ORDER BY n DESC, v) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE user_profiles)) LEFT JOIN counts USING (column_name)
GROUP BY 1
