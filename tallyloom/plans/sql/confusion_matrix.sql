WITH taken AS (
    SELECT true_segment AS truth, declared_segment AS guess FROM shoppers WHERE truth IS NOT NULL AND guess IS NOT NULL
), classes AS (
    SELECT truth AS name FROM taken UNION SELECT guess FROM taken
), cells AS (
    SELECT name AS true_class, unnest((SELECT list(name) FROM classes)) AS predicted_class FROM classes
)
SELECT true_class, predicted_class, count(truth) AS row_count
FROM cells LEFT JOIN taken ON truth = true_class AND guess = predicted_class
GROUP BY 1, 2
