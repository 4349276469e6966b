-- The first listed symbol's stored compact slopes for 20, 50 and 200 days, 252 latest rows each.
WITH cal AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS day_idx
  FROM (SELECT DISTINCT date FROM adjusted_prices) AS d),
first AS (
  SELECT regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker FROM universe
  WHERE regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(ticker, '^\s+|\s+$', '', 'g') <> ''
  ORDER BY line_no LIMIT 1),
sec AS (SELECT security_id FROM securities WHERE is_active AND yf_ticker = (SELECT yf_ticker FROM first)),
grid AS (
  SELECT c.date, c.day_idx, CAST(p.adj_close AS DOUBLE) AS y
  FROM cal c LEFT JOIN adjusted_prices p ON p.security_id = (SELECT security_id FROM sec) AND p.date = c.date
  WHERE EXISTS (SELECT 1 FROM sec)),
pos AS (SELECT *, CASE WHEN y IS NOT NULL THEN count(y) OVER (ORDER BY day_idx) END AS x FROM grid),
s AS (
  SELECT lb.lookback, g.date,
         CASE WHEN count(w.y) >= 2 THEN round(regr_slope(w.y, CAST(w.x AS DOUBLE)), 10) END AS slope
  FROM grid g CROSS JOIN (SELECT unnest([20, 50, 200]) AS lookback) lb
  JOIN pos w ON w.day_idx BETWEEN g.day_idx - lb.lookback + 1 AND g.day_idx
  WHERE g.day_idx >= lb.lookback - 1
  GROUP BY lb.lookback, g.date),
top AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY lookback ORDER BY date DESC) <= 252)
SELECT date, max(CASE WHEN lookback = 20 THEN slope END) AS slope_20,
       max(CASE WHEN lookback = 50 THEN slope END) AS slope_50,
       max(CASE WHEN lookback = 200 THEN slope END) AS slope_200
FROM top GROUP BY date
