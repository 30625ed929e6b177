WITH rated AS (
    SELECT * FROM reviews WHERE title IS NOT NULL AND rating BETWEEN 1 AND 5
), titles AS (
    SELECT title, count(*) AS rating_count FROM rated GROUP BY 1
), scores AS (
    SELECT user_id, title, avg(rating) AS y FROM rated GROUP BY 1, 2
), anchors AS (
    SELECT user_id, title AS anchor_title, y AS x
    FROM scores
    WHERE title IN (SELECT title FROM titles ORDER BY rating_count DESC, title LIMIT 2)
), pairs AS (
    SELECT
        anchor_title,
        title,
        count(*) AS shared_users,
        CASE WHEN abs(corr(x, y)) > 1e-9 THEN corr(x, y) ELSE 0 END AS correlation
    FROM scores JOIN anchors USING (user_id)
    GROUP BY 1, 2
    HAVING min(x) < max(x) AND min(y) < max(y)
), placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY anchor_title, rating_count > 100 ORDER BY round(correlation, 9) DESC, title)
            AS place
    FROM pairs JOIN titles USING (title)
)
SELECT * EXCLUDE (place), CASE WHEN rating_count > 100 AND place <= 5 THEN place::INT END AS top_rank FROM placed
