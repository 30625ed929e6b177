WITH quotes AS (
    SELECT DISTINCT ticker, trade_date, close_price
    FROM stock_prices
    WHERE isfinite(close_price) AND close_price > 0 AND trade_date BETWEEN DATE '2018-04-01' AND DATE '2019-03-31'
)
SELECT
    *,
    CASE WHEN count(*) OVER last_13 = 13 THEN avg(close_price) OVER last_13 END AS mean_13,
    CASE WHEN count(*) OVER last_21 = 21 THEN avg(close_price) OVER last_21 END AS mean_21,
    CASE WHEN count(*) OVER last_30 = 30 THEN avg(close_price) OVER last_30 END AS mean_30,
    CASE WHEN count(*) OVER last_55 = 55 THEN avg(close_price) OVER last_55 END AS mean_55
FROM quotes
WINDOW
    last_13 AS (PARTITION BY ticker ORDER BY trade_date ROWS 12 PRECEDING),
    last_21 AS (PARTITION BY ticker ORDER BY trade_date ROWS 20 PRECEDING),
    last_30 AS (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING),
    last_55 AS (PARTITION BY ticker ORDER BY trade_date ROWS 54 PRECEDING)
