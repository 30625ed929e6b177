WITH quotes AS (
    SELECT DISTINCT ticker, trade_date, close_price
    FROM stock_prices
    WHERE isfinite(close_price) AND close_price > 0
)
SELECT
    *,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS middle_band,
    middle_band + 2 * stddev_samp(close_price) OVER recent AS upper_band,
    middle_band - 2 * stddev_samp(close_price) OVER recent AS lower_band
FROM quotes
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
