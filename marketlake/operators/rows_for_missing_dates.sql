-- Newest feed rows of every symbol on days the adjusted table lacks.
WITH expected AS (
  SELECT DISTINCT date FROM daily_bars
  WHERE symbol = 'SPY' AND polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
    AND close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%')
    AND date BETWEEN DATE '2025-11-28' - INTERVAL 40 DAY AND DATE '2025-11-28'
  ORDER BY date DESC LIMIT 30),
missing AS (SELECT date FROM expected e WHERE NOT EXISTS (SELECT 1 FROM adjusted_prices p WHERE p.date = e.date))
SELECT symbol, date,
       CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close,
       CASE WHEN adj_close::VARCHAR ILIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
       CASE WHEN volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE volume END AS volume
FROM daily_bars
WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00' AND date IN (SELECT date FROM missing)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1
