-- Days on which the sign of a rolling slope differs from that of the last slope that had one.
WITH cal AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS day_idx
  FROM (SELECT DISTINCT date FROM adjusted_prices) AS d),
act AS (SELECT security_id FROM securities WHERE is_active),
grid AS (
  SELECT a.security_id, c.date, c.day_idx, CAST(p.adj_close AS DOUBLE) AS y
  FROM act a CROSS JOIN cal c
  LEFT JOIN adjusted_prices p ON p.security_id = a.security_id AND p.date = c.date),
lb AS (SELECT unnest([10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 150, 200]) AS lookback),
s AS (
  SELECT CAST(lb.lookback AS INTEGER) AS lookback, g.date, g.security_id,
         CASE WHEN regr_count(w.y, w.day_idx) >= 2
              THEN regr_slope(w.y, CAST(w.day_idx AS DOUBLE)) END AS slope
  FROM grid g JOIN lb ON g.day_idx >= lb.lookback - 1
  JOIN grid w ON w.security_id = g.security_id
             AND w.day_idx BETWEEN g.day_idx - lb.lookback + 1 AND g.day_idx
  GROUP BY lb.lookback, g.date, g.security_id),
t AS (
  SELECT *, lag(slope) OVER w AS previous_slope, lag(date) OVER w AS previous_date
  FROM s WHERE round(slope, 10) <> 0 WINDOW w AS (PARTITION BY lookback, security_id ORDER BY date))
SELECT lookback, security_id, date, CASE WHEN slope > 0 THEN 'up' ELSE 'down' END, slope, previous_slope, previous_date
FROM t WHERE sign(slope) <> sign(previous_slope)
