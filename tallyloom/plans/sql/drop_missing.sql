WITH marked AS (
    SELECT [
        shopper_id IS NOT NULL,
        tier IS NOT NULL,
        age::VARCHAR <> 'nan',
        card_expiry IS NOT NULL,
        session_length::VARCHAR <> 'nan',
        app_time::VARCHAR <> 'nan',
        site_time::VARCHAR <> 'nan',
        membership_years::VARCHAR <> 'nan'
    ] AS present, list_sum([flag::INT FOR flag IN present]) AS filled
    FROM shoppers
), rules AS (
    SELECT *, unnest(range(1, 9)) AS place, unnest([
        'shopper_id', 'tier', 'age', 'card_expiry', 'session_length', 'app_time', 'site_time', 'membership_years'
    ]) AS column_name
    FROM (VALUES ('complete_rows', 8), ('threshold', 7), ('complete_columns', 0)) AS needs (rule_name, needed)
)
SELECT rule_name, column_name, count(filled) AS row_count, count(*) FILTER (present[place]) AS present_count
FROM rules LEFT JOIN marked ON filled >= needed
GROUP BY 1, 2
HAVING rule_name <> 'complete_columns' OR present_count = row_count
