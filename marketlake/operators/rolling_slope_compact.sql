-- Rolling slope over the last N calendar days, missing days closed up.
WITH cal AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS day_idx
  FROM (SELECT DISTINCT date FROM adjusted_prices) AS d),
act AS (SELECT security_id FROM securities WHERE is_active),
grid AS (
  SELECT a.security_id, c.date, c.day_idx, CAST(p.adj_close AS DOUBLE) AS y
  FROM act a CROSS JOIN cal c
  LEFT JOIN adjusted_prices p ON p.security_id = a.security_id AND p.date = c.date),
lb AS (SELECT unnest([10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 150, 200]) AS lookback)
SELECT CAST(lb.lookback AS INTEGER) AS lookback, g.date, g.security_id,
       CASE WHEN count(w.y) >= 2 THEN regr_slope(w.y, CAST(w.pos AS DOUBLE)) END AS slope
FROM grid g JOIN lb ON g.day_idx >= lb.lookback - 1
JOIN (SELECT *, CASE WHEN y IS NOT NULL THEN
                  count(y) OVER (PARTITION BY security_id ORDER BY day_idx) END AS pos
      FROM grid) w
  ON w.security_id = g.security_id
 AND w.day_idx BETWEEN g.day_idx - lb.lookback + 1 AND g.day_idx
GROUP BY lb.lookback, g.date, g.security_id
