-- Today's rows: each listed symbol's latest non-NULL value in its newest download.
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
polls AS (SELECT * FROM daily_bars WHERE polled_at <= TIMESTAMPTZ '2025-11-28 21:00:00+00'),
last AS (SELECT symbol, max(polled_at) AS polled_at FROM polls GROUP BY symbol),
dl AS (SELECT DISTINCT p.symbol, p.date,
              CASE WHEN p.close::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.close END AS close,
              CASE WHEN p.high::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.high END AS high,
              CASE WHEN p.low::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.low END AS low
       FROM polls p JOIN last USING (symbol, polled_at)),
long AS (SELECT symbol, date, 'close' AS field, close AS v FROM dl
         UNION ALL SELECT symbol, date, 'high', high FROM dl
         UNION ALL SELECT symbol, date, 'low', low FROM dl),
latest AS (SELECT symbol, field, v, date FROM long WHERE v IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY symbol, field ORDER BY date DESC) = 1),
fields AS (SELECT unnest(['close', 'high', 'low']) AS field)
SELECT fields.field, DATE '2025-11-28' AS date, u.column_name AS symbol,
       CAST(round(l.v, 6) AS DECIMAL(18, 6)) AS value, l.date AS source_date
FROM u CROSS JOIN fields LEFT JOIN latest l ON l.symbol = u.yf_ticker AND l.field = fields.field
