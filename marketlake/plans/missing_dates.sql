-- Expected days (proxy calendar) with no row at all in each stored price table.
WITH expected AS (
  SELECT DISTINCT date FROM daily_bars
  WHERE symbol = 'SPY' AND polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
    AND close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%')
    AND date BETWEEN DATE '2025-11-28' - INTERVAL 40 DAY AND DATE '2025-11-28'
  ORDER BY date DESC LIMIT 30),
tables AS (
  SELECT 'closing_prices' AS table_name, date FROM prices WHERE field = 'close'
  UNION ALL SELECT 'high_prices', date FROM prices WHERE field = 'high'
  UNION ALL SELECT 'low_prices', date FROM prices WHERE field = 'low'
  UNION ALL SELECT 'adjusted_prices', date FROM adjusted_prices),
names AS (SELECT unnest(['closing_prices', 'high_prices', 'low_prices', 'adjusted_prices']) AS table_name)
SELECT n.table_name, CAST(e.date AS DATE) AS date FROM names n CROSS JOIN expected e
WHERE NOT EXISTS (SELECT 1 FROM tables t WHERE t.table_name = n.table_name AND t.date = e.date)
