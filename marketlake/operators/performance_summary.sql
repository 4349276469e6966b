-- Return, volatility and largest fall of each active security over the 252 latest trading days.
WITH days AS (SELECT DISTINCT date FROM adjusted_prices ORDER BY date DESC LIMIT 252),
closes AS (
  SELECT security_id, date, CAST(adj_close AS DOUBLE) AS p,
         row_number() OVER w AS i, lag(CAST(adj_close AS DOUBLE)) OVER w AS before, max(CAST(adj_close AS DOUBLE)) OVER w AS top
  FROM adjusted_prices WHERE date IN (SELECT date FROM days) AND adj_close IS NOT NULL
  WINDOW w AS (PARTITION BY security_id ORDER BY date)),
sums AS (
  SELECT security_id, count(*) AS k, min(p) AS lowest, arg_max(p, i) / nullif(arg_min(p, i), 0) - 1 AS total_return,
         CASE WHEN count(*) > 2 THEN stddev_samp(p / nullif(before, 0) - 1) * sqrt(252) END AS volatility,
         min(p / nullif(top, 0) - 1) AS max_drawdown
  FROM closes GROUP BY security_id)
SELECT CAST(s.security_id AS BIGINT), s.yf_ticker, coalesce(k, 0),
       CASE WHEN k >= 2 AND lowest > 0 THEN total_return END,
       CASE WHEN k >= 2 AND lowest > 0 THEN volatility END,
       CASE WHEN k >= 2 AND lowest > 0 THEN max_drawdown END
FROM securities s LEFT JOIN sums ON sums.security_id = s.security_id
WHERE s.is_active
