WITH quotes AS (
    SELECT DISTINCT basket, ticker, trade_date, close_price
    FROM stock_prices
    WHERE isfinite(close_price) AND close_price > 0
), changes AS (
    SELECT *, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS change
    FROM quotes
    QUALIFY change IS NOT NULL
), aligned AS (
    SELECT basket, ticker, change AS x, avg(change) OVER (PARTITION BY basket, trade_date) AS y
    FROM changes
    WHERE basket IS NOT NULL
)
SELECT
    basket,
    ticker,
    count(*) AS return_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM aligned
GROUP BY 1, 2
