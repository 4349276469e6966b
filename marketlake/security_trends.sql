-- 20, 50 and 200-day positional trends of active securities over the last 252 trading days.
WITH cal AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS day_idx
  FROM (SELECT DISTINCT date FROM adjusted_prices) AS d),
act AS (SELECT security_id, yf_ticker FROM securities WHERE is_active),
grid AS (
  SELECT a.security_id, a.yf_ticker, c.date, c.day_idx, CAST(p.adj_close AS DOUBLE) AS y
  FROM act a CROSS JOIN cal c
  LEFT JOIN adjusted_prices p ON p.security_id = a.security_id AND p.date = c.date),
recent AS (SELECT * FROM grid WHERE day_idx >= (SELECT count(*) FROM cal) - 252),
s AS (
  SELECT g.security_id, g.date, lb.lookback,
         CASE WHEN g.day_idx >= lb.lookback - 1 AND regr_count(w.y, w.day_idx) >= 2
              THEN regr_slope(w.y, CAST(w.day_idx AS DOUBLE)) END AS slope
  FROM recent g CROSS JOIN (SELECT unnest([20, 50, 200]) AS lookback) lb
  JOIN grid w ON w.security_id = g.security_id
             AND w.day_idx BETWEEN g.day_idx - lb.lookback + 1 AND g.day_idx
  GROUP BY g.security_id, g.date, g.day_idx, lb.lookback)
SELECT r.security_id, r.yf_ticker, r.date,
       max(CASE WHEN s.lookback = 20 THEN s.slope END) AS slope_20,
       max(CASE WHEN s.lookback = 50 THEN s.slope END) AS slope_50,
       max(CASE WHEN s.lookback = 200 THEN s.slope END) AS slope_200
FROM recent r JOIN s USING (security_id, date)
GROUP BY r.security_id, r.yf_ticker, r.date
