-- Per security: slope of adjusted close on trading-day position over the whole table.
WITH cal AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS day_idx
  FROM (SELECT DISTINCT date FROM adjusted_prices) AS d)
SELECT p.security_id, count(p.adj_close) AS n_points,
       CASE WHEN count(p.adj_close) >= 2
            THEN regr_slope(CAST(p.adj_close AS DOUBLE), CAST(c.day_idx AS DOUBLE)) END AS slope
FROM adjusted_prices p JOIN cal c USING (date)
GROUP BY p.security_id
