-- Close, high and low of every symbol on the newest date stored for each field.
WITH newest AS (SELECT field, max(date) AS date FROM prices GROUP BY field),
symbols AS (SELECT DISTINCT field, symbol FROM prices)
SELECT CASE s.field WHEN 'close' THEN 'closing_prices' WHEN 'high' THEN 'high_prices' ELSE 'low_prices' END, n.date, s.symbol, p.value
FROM symbols s JOIN newest n ON n.field = s.field
LEFT JOIN prices p ON p.field = s.field AND p.symbol = s.symbol AND p.date = n.date
