-- Adjusted rows of the newest download day after a partial upsert (raw close kept).
WITH polls AS (SELECT * FROM daily_bars WHERE polled_at <= TIMESTAMPTZ '2025-11-28 20:58:00+00'),
last AS (SELECT symbol, max(polled_at) AS polled_at FROM polls GROUP BY symbol),
dl AS (SELECT DISTINCT p.symbol, p.date,
              CASE WHEN p.close::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.close END AS close,
              CASE WHEN p.adj_close::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.adj_close END AS adj_close,
              CASE WHEN p.volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.volume END AS volume
       FROM polls p JOIN last USING (symbol, polled_at)),
day AS (SELECT * FROM dl WHERE date = (SELECT max(date) FROM dl)),
src AS (
  SELECT s.security_id, d.date, CAST(round_even(d.close, 6) AS DECIMAL(18, 6)) AS raw_close,
         CAST(round_even(d.adj_close / d.close, 10) AS DECIMAL(18, 10)) AS adj_factor,
         CAST(round_even(d.adj_close, 6) AS DECIMAL(18, 6)) AS adj_close,
         CAST(trunc(d.volume) AS BIGINT) AS volume
  FROM day d JOIN securities s ON s.yf_ticker = d.symbol
  WHERE d.close IS NOT NULL AND d.adj_close IS NOT NULL AND d.close <> 0)
SELECT coalesce(s.security_id, t.security_id) AS security_id, coalesce(s.date, t.date) AS date,
       CASE WHEN t.security_id IS NOT NULL THEN t.raw_close ELSE s.raw_close END AS raw_close,
       CASE WHEN s.security_id IS NOT NULL THEN s.adj_factor ELSE t.adj_factor END AS adj_factor,
       CASE WHEN s.security_id IS NOT NULL THEN s.adj_close ELSE t.adj_close END AS adj_close,
       CASE WHEN s.security_id IS NOT NULL THEN s.volume ELSE t.volume END AS volume
FROM src s FULL OUTER JOIN (SELECT * FROM adjusted_prices WHERE date = (SELECT max(date) FROM dl)) t
  ON s.security_id = t.security_id AND s.date = t.date
