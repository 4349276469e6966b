-- Adjusted table after restating a year of factors (raw close kept) and inserting absent rows.
WITH f AS (
  SELECT symbol, date,
         CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN adj_close::VARCHAR ILIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE volume END AS volume
  FROM daily_bars WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1),
src AS (
  SELECT s.security_id, f.date, CAST(round_even(f.close, 6) AS DECIMAL(18, 6)) AS raw_close,
         CAST(round_even(f.adj_close / f.close, 10) AS DECIMAL(18, 10)) AS adj_factor,
         CAST(round_even(f.adj_close, 6) AS DECIMAL(18, 6)) AS adj_close,
         CAST(trunc(f.volume) AS BIGINT) AS volume
  FROM f JOIN securities s ON s.yf_ticker = f.symbol
  WHERE f.close IS NOT NULL AND f.adj_close IS NOT NULL AND f.close <> 0
    AND f.date BETWEEN DATE '2024-11-28' AND DATE '2025-11-28')
SELECT coalesce(s.security_id, t.security_id) AS security_id, coalesce(s.date, t.date) AS date,
       CASE WHEN t.security_id IS NOT NULL THEN t.raw_close ELSE s.raw_close END AS raw_close,
       CASE WHEN s.security_id IS NOT NULL THEN s.adj_factor ELSE t.adj_factor END AS adj_factor,
       CASE WHEN s.security_id IS NOT NULL THEN s.adj_close ELSE t.adj_close END AS adj_close,
       CASE WHEN s.security_id IS NOT NULL THEN s.volume ELSE t.volume END AS volume
FROM src s FULL OUTER JOIN adjusted_prices t ON s.security_id = t.security_id AND s.date = t.date
