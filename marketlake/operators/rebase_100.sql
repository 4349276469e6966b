-- Closes over the 252 latest dates rescaled so each symbol's first date is 100.
WITH c AS (SELECT * FROM prices WHERE field = 'close'),
d AS (SELECT DISTINCT date FROM c ORDER BY date DESC LIMIT 252),
s AS (SELECT DISTINCT symbol FROM c),
g AS (SELECT d.date, s.symbol, CAST(c.value AS DOUBLE) AS v
      FROM d CROSS JOIN s LEFT JOIN c ON c.date = d.date AND c.symbol = s.symbol),
b AS (SELECT symbol, arg_min(v, date) AS base FROM g GROUP BY symbol)
SELECT g.date, g.symbol,
       CASE WHEN b.base IS NULL OR b.base = 0 OR g.v IS NULL THEN NULL ELSE g.v / b.base * 100 END AS rebased
FROM g JOIN b USING (symbol)
