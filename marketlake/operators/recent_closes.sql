-- Closes of every stored symbol on the 252 latest close dates.
WITH c AS (SELECT * FROM prices WHERE field = 'close'),
d AS (SELECT DISTINCT date FROM c ORDER BY date DESC LIMIT 252),
s AS (SELECT DISTINCT symbol FROM c)
SELECT d.date, s.symbol, c.value
FROM d CROSS JOIN s LEFT JOIN c ON c.date = d.date AND c.symbol = s.symbol
