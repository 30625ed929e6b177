WITH quotes AS (
    SELECT DISTINCT ticker, trade_date, close_price
    FROM stock_prices
    WHERE isfinite(close_price) AND close_price > 0
), changes AS (
    SELECT *, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return
    FROM quotes
)
SELECT
    ticker,
    max(close_price) AS max_close,
    count(daily_return) AS return_count,
    first(trade_date ORDER BY daily_return, trade_date) FILTER (daily_return IS NOT NULL) AS worst_day,
    first(trade_date ORDER BY daily_return DESC, trade_date) FILTER (daily_return IS NOT NULL) AS best_day,
    stddev_samp(daily_return) AS volatility,
    stddev_samp(daily_return) FILTER (year(trade_date) = 2019) AS volatility_2019
FROM changes
GROUP BY 1
