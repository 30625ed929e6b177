WITH ratings AS (
    SELECT user_id, item_id, arg_max(rating, review_id) AS rating
    FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY ALL
), lengths AS (
    SELECT user_id, sqrt(sum(rating * rating)) AS length FROM ratings GROUP BY ALL
), products AS (
    SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS shared_items, sum(a.rating * b.rating) AS product
    FROM ratings a JOIN ratings b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY ALL
), cosines AS (
    SELECT p.user_id, neighbour_id, shared_items, product / (a.length * b.length) AS cosine
    FROM products p JOIN lengths a ON a.user_id = p.user_id JOIN lengths b ON b.user_id = p.neighbour_id
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(cosine, 9) DESC, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, shared_items, cosine
FROM cosines QUALIFY neighbour_rank <= 10
