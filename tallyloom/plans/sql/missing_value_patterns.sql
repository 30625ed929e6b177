WITH gaps AS (
    SELECT shopper_id, list(name ORDER BY name) FILTER (text IS NULL OR (text = 'nan' AND kind = 'DOUBLE')) AS names
    FROM (SELECT shopper_id, COLUMNS(* EXCLUDE (shopper_id))::VARCHAR FROM shoppers)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (shopper_id))))
    JOIN (SELECT column_name AS name, column_type AS kind FROM (DESCRIBE shoppers)) USING (name)
    GROUP BY 1
)
SELECT coalesce(names, []) AS missing_columns, count(*) AS row_count FROM gaps GROUP BY 1
