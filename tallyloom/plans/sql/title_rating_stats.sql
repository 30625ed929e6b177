WITH titles AS (
    SELECT
        title,
        count(*) AS rating_count,
        avg(rating) AS mean_rating,
        row_number() OVER (ORDER BY count(*) DESC, title) AS place
    FROM reviews
    WHERE title IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY 1
)
SELECT title, rating_count, mean_rating, CASE WHEN place <= 10 THEN place::INT END AS top_rank FROM titles
