-- Each listed symbol's last non-NULL close, high and low within the five latest feed dates.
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
  FROM daily_bars WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00' AND date <= DATE '2025-11-28'
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1),
w AS (SELECT * FROM f WHERE date IN (SELECT DISTINCT date FROM f ORDER BY date DESC LIMIT 5)),
long AS (SELECT symbol, date, 'close' AS field, close AS v FROM w
         UNION ALL SELECT symbol, date, 'high', high FROM w
         UNION ALL SELECT symbol, date, 'low', low FROM w),
latest AS (SELECT symbol, field, v, date FROM long WHERE v IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY symbol, field ORDER BY date DESC) = 1),
fields AS (SELECT unnest(['close', 'high', 'low']) AS field)
SELECT u.column_name, fields.field, l.v AS value, l.date AS source_date
FROM u CROSS JOIN fields LEFT JOIN latest l ON l.symbol = u.yf_ticker AND l.field = fields.field
