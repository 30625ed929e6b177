SELECT
    count(*) AS rating_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT item_id) AS item_count,
    round_even(1 - rating_count / nullif(user_count * item_count, 0), 3) AS sparsity
FROM reviews
WHERE rating BETWEEN 1 AND 5
