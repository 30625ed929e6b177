WITH taken AS (
    SELECT true_segment AS truth, declared_segment AS guess FROM shoppers WHERE truth IS NOT NULL AND guess IS NOT NULL
), classes AS (
    SELECT truth AS name FROM taken UNION SELECT guess FROM taken
), scores AS (
    SELECT
        name::VARCHAR AS class_name,
        coalesce((SELECT avg((truth = guess)::INT) FROM taken WHERE guess = name), 0) AS p,
        coalesce((SELECT avg((truth = guess)::INT) FROM taken WHERE truth = name), 0) AS r,
        (SELECT count(*) FROM taken WHERE truth = name) AS n
    FROM classes
), with_f1 AS (
    SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM scores
)
SELECT class_name, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM with_f1
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM with_f1 HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM with_f1 HAVING count(*) > 0
UNION ALL
SELECT 'accuracy', avg(hit), avg(hit), avg(hit), count(*)
FROM (SELECT (truth = guess)::INT AS hit FROM taken) HAVING count(*) > 0
