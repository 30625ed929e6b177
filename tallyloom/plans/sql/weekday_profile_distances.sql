WITH entries AS (
    SELECT entry_id, (isodow(create_date) - 1)::INT AS weekday, hour(create_date) AS hour
    FROM point_ledger
    WHERE create_date IS NOT NULL
), cells AS (
    SELECT weekday, hour, count(entry_id) AS n
    FROM (SELECT weekday, unnest(range(24)) AS hour FROM (SELECT DISTINCT weekday FROM entries))
    LEFT JOIN entries USING (weekday, hour)
    GROUP BY 1, 2
), scaled AS (
    SELECT
        weekday,
        hour,
        coalesce((n - min(n) OVER hourly) / nullif(max(n) OVER hourly - min(n) OVER hourly, 0), 0) AS level
    FROM cells
    WINDOW hourly AS (PARTITION BY hour)
)
SELECT a.weekday AS weekday_a, b.weekday AS weekday_b, sqrt(sum((a.level - b.level) ** 2)) AS distance
FROM scaled a JOIN scaled b ON a.hour = b.hour AND a.weekday < b.weekday
GROUP BY 1, 2
