-- Daily bars of the year up to 2025-11-28, newest poll per symbol and day, NaN as NULL.
SELECT symbol, date,
  CASE WHEN open::VARCHAR ILIKE '%nan%' THEN NULL ELSE open END AS open,
  CASE WHEN high::VARCHAR ILIKE '%nan%' THEN NULL ELSE high END AS high,
  CASE WHEN low::VARCHAR ILIKE '%nan%' THEN NULL ELSE low END AS low,
  CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close,
  CASE WHEN adj_close::VARCHAR ILIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
  CASE WHEN volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE volume END AS volume,
  polled_at
FROM daily_bars
WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
  AND date BETWEEN DATE '2024-11-28' AND DATE '2025-11-28'
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1
