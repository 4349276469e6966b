-- The 30 latest days on which SPY has a usable close, as known at the end of 2025-11-28.
SELECT DISTINCT date FROM daily_bars
WHERE symbol = 'SPY' AND polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
  AND close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%')
  AND date BETWEEN DATE '2025-11-28' - INTERVAL 40 DAY AND DATE '2025-11-28'
ORDER BY date DESC LIMIT 30
