-- Missing and fillable days per table, per family and overall.
WITH expected AS (
  SELECT DISTINCT date FROM daily_bars
  WHERE symbol = 'SPY' AND polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
    AND close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%')
    AND date BETWEEN DATE '2025-11-28' - INTERVAL 40 DAY AND DATE '2025-11-28'
  ORDER BY date DESC LIMIT 30),
stored AS (
  SELECT 'closing_prices' AS table_name, date FROM prices WHERE field = 'close'
  UNION ALL SELECT 'high_prices', date FROM prices WHERE field = 'high'
  UNION ALL SELECT 'low_prices', date FROM prices WHERE field = 'low'
  UNION ALL SELECT 'adjusted_prices', date FROM adjusted_prices),
names AS (SELECT * FROM (VALUES ('wide', 'closing_prices'), ('wide', 'high_prices'), ('wide', 'low_prices'),
                                ('adjusted', 'adjusted_prices')) AS n(family, table_name)),
missing AS (SELECT n.family, n.table_name, e.date FROM names n CROSS JOIN expected e
            WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.table_name = n.table_name AND s.date = e.date)),
u AS (SELECT DISTINCT regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker FROM universe
      WHERE regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(ticker, '^\s+|\s+$', '', 'g') <> ''),
f AS (
  SELECT symbol, date,
         CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN adj_close::VARCHAR ILIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close
  FROM daily_bars WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1),
adj_fill AS (
  SELECT count(*) AS n FROM f JOIN securities s ON s.yf_ticker = f.symbol
  WHERE f.close IS NOT NULL AND f.adj_close IS NOT NULL AND f.close <> 0
    AND f.date IN (SELECT date FROM missing WHERE table_name = 'adjusted_prices')
    AND NOT EXISTS (SELECT 1 FROM adjusted_prices p WHERE p.security_id = s.security_id AND p.date = f.date)),
per_table AS (
  SELECT n.family, n.table_name, count(m.date) AS missing,
         CASE WHEN n.table_name = 'adjusted_prices' THEN (SELECT n FROM adj_fill)
              ELSE count(CASE WHEN m.date IN (SELECT date FROM f WHERE symbol IN (SELECT yf_ticker FROM u)) THEN 1 END) END AS fillable
  FROM names n LEFT JOIN missing m ON m.table_name = n.table_name
  GROUP BY n.family, n.table_name)
SELECT family, table_name, CAST(sum(missing) AS BIGINT) AS missing, CAST(sum(fillable) AS BIGINT) AS fillable
FROM per_table GROUP BY ROLLUP (family, table_name)
