-- Close rows of 2025-11-17..2025-11-28 replace whole stored (field, date) groups.
WITH u0 AS (
  SELECT line_no, regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker,
         regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS alias FROM universe),
u1 AS (
  SELECT *, CASE WHEN alias = '^GSPC' THEN 'sp500' WHEN alias = '^NDX' THEN 'nasdaq100'
                 WHEN alias = '^DJI' THEN 'dow'
                 WHEN regexp_matches(translate(lower(alias), '- ^', '__'), '^[0-9]')
                   THEN 't_' || translate(lower(alias), '- ^', '__')
                 ELSE translate(lower(alias), '- ^', '__') END AS column_name
  FROM u0 WHERE yf_ticker <> '' AND alias <> ''),
u AS (SELECT * FROM u1 QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY line_no) = 1),
f AS (
  SELECT symbol, date,
         CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN high::VARCHAR ILIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN low::VARCHAR ILIKE '%nan%' THEN NULL ELSE low END AS low
  FROM daily_bars WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1),
fl AS (SELECT * FROM f WHERE symbol IN (SELECT yf_ticker FROM u)
       AND date BETWEEN DATE '2025-11-17' AND DATE '2025-11-28'),
src AS (SELECT 'close' AS field, d.date, u.column_name AS symbol,
               CAST(round(fl.close, 6) AS DECIMAL(18, 6)) AS value
        FROM (SELECT DISTINCT date FROM fl) d CROSS JOIN u
        LEFT JOIN fl ON fl.date = d.date AND fl.symbol = u.yf_ticker)
SELECT field, date, symbol, value FROM prices p
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.field = p.field AND s.date = p.date)
UNION ALL SELECT * FROM src
