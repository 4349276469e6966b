-- Feed rows for proxy-calendar days with no adjusted row at all, insert-only.
WITH expected AS (
  SELECT DISTINCT date FROM daily_bars
  WHERE symbol = 'SPY' AND polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
    AND close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%')
    AND date BETWEEN DATE '2025-11-28' - INTERVAL 40 DAY AND DATE '2025-11-28'
  ORDER BY date DESC LIMIT 30),
missing AS (SELECT date FROM expected e WHERE NOT EXISTS (SELECT 1 FROM adjusted_prices p WHERE p.date = e.date)),
f AS (
  SELECT symbol, date,
         CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN adj_close::VARCHAR ILIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE volume END AS volume
  FROM daily_bars WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1)
SELECT s.security_id, f.date, CAST(round_even(f.close, 6) AS DECIMAL(18, 6)) AS raw_close,
       CAST(round_even(f.adj_close / f.close, 10) AS DECIMAL(18, 10)) AS adj_factor,
       CAST(round_even(f.adj_close, 6) AS DECIMAL(18, 6)) AS adj_close,
       CAST(trunc(f.volume) AS BIGINT) AS volume
FROM f JOIN securities s ON s.yf_ticker = f.symbol
WHERE f.close IS NOT NULL AND f.adj_close IS NOT NULL AND f.close <> 0
  AND f.date IN (SELECT date FROM missing)
