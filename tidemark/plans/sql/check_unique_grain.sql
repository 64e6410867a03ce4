-- Repeated (symbol, trading_date) keys of the daily equity bar model.
SELECT symbol, trading_date, count(*) AS row_count FROM ({stage_daily_prices}) s GROUP BY ALL HAVING count(*) > 1
