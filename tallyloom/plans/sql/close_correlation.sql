WITH quotes AS (
    SELECT DISTINCT basket, ticker, trade_date, close_price
    FROM stock_prices
    WHERE isfinite(close_price) AND close_price > 0 AND basket IS NOT NULL
), aligned AS (
    SELECT basket, a.ticker AS ticker_a, b.ticker AS ticker_b, a.close_price AS x, b.close_price AS y
    FROM quotes a JOIN quotes b USING (basket, trade_date)
    WHERE a.ticker < b.ticker
)
SELECT
    basket,
    ticker_a,
    ticker_b,
    count(*) AS shared_days,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM aligned
GROUP BY 1, 2, 3
