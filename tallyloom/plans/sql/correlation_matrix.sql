WITH names AS (
    SELECT ['age', 'yearly_spend', 'session_length', 'app_time', 'site_time', 'membership_years'] AS all_names
), cells AS (
    SELECT column_a, unnest(all_names) AS column_b FROM (SELECT *, unnest(all_names) AS column_a FROM names)
), finite AS (
    SELECT shopper_id, name, v
    FROM (
        UNPIVOT shoppers ON age, yearly_spend, session_length, app_time, site_time, membership_years
        INTO NAME name VALUE v
    )
    WHERE isfinite(v)
), paired AS (
    SELECT a.name AS column_a, b.name AS column_b, a.v AS x, b.v AS y FROM finite a JOIN finite b USING (shopper_id)
)
SELECT
    column_a,
    column_b,
    count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM cells LEFT JOIN paired USING (column_a, column_b)
GROUP BY 1, 2
