WITH quotes AS (
    SELECT DISTINCT ticker, trade_date, close_price FROM stock_prices WHERE isfinite(close_price) AND close_price > 0
), observed AS (
    SELECT ticker, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS v
    FROM quotes
    QUALIFY isfinite(v) AND trade_date BETWEEN DATE '2018-04-01' AND DATE '2019-03-31'
), ranges AS (
    SELECT ticker, min(v) - 0.5 * (min(v) = max(v))::INT AS lo, max(v) + 0.5 * (min(v) = max(v))::INT AS hi
    FROM observed
    GROUP BY 1
), binned AS (
    SELECT ticker, least(floor(100 * (v - lo) / (hi - lo)), 99)::INT AS bin_no, count(*) AS n
    FROM observed JOIN ranges USING (ticker)
    GROUP BY 1, 2
)
SELECT
    ticker,
    bin_no,
    lo + bin_no * (hi - lo) / 100 AS bin_start,
    bin_start + (hi - lo) / 100 AS bin_end,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (ticker, bin_no)
