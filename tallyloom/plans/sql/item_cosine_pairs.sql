WITH ratings AS (
    SELECT user_id, item_id, rating, review_id
    FROM reviews
    WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY review_id DESC) = 1
), sized AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY item_id)) AS size FROM ratings
)
SELECT
    a.item_id AS item_a,
    b.item_id AS item_b,
    count(*) AS shared_users,
    sum(a.rating * b.rating) / max(a.size * b.size) AS cosine
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2
