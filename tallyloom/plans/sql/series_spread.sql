WITH quotes AS (
    SELECT DISTINCT basket, ticker, trade_date, close_price
    FROM stock_prices
    WHERE isfinite(close_price) AND close_price > 0 AND basket IS NOT NULL
), followers AS (
    SELECT DISTINCT basket, ticker, min(ticker) OVER (PARTITION BY basket) AS lead_ticker
    FROM quotes
    QUALIFY ticker <> lead_ticker
), own AS (
    SELECT * FROM followers JOIN quotes USING (basket, ticker)
), leads AS (
    SELECT f.*, trade_date, close_price AS lead_close
    FROM followers f JOIN quotes q ON q.basket = f.basket AND q.ticker = f.lead_ticker
)
SELECT basket, ticker, trade_date, lead_ticker, close_price, lead_close, close_price - lead_close AS spread
FROM own FULL JOIN leads USING (basket, ticker, lead_ticker, trade_date)
