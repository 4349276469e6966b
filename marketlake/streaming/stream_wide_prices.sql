-- For each UTC date of counted polls: the live rows as of that date's newest counted poll.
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
at_d AS (SELECT CAST(polled_at AS DATE) AS d, max(polled_at) AS at FROM daily_bars
         WHERE isodow(polled_at) <= 5 AND hour(polled_at) * 60 + minute(polled_at) BETWEEN 870 AND 1259
         GROUP BY 1),
polls AS (SELECT a.d, b.* FROM at_d a JOIN daily_bars b ON b.polled_at <= a.at),
last AS (SELECT d, symbol, max(polled_at) AS polled_at FROM polls GROUP BY d, symbol),
dl AS (SELECT DISTINCT p.d, p.symbol, p.date,
              CASE WHEN p.close::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.close END AS close,
              CASE WHEN p.high::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.high END AS high,
              CASE WHEN p.low::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.low END AS low
       FROM polls p JOIN last USING (d, symbol, polled_at)),
long AS (SELECT d, symbol, date, 'close' AS field, close AS v FROM dl
         UNION ALL SELECT d, symbol, date, 'high', high FROM dl
         UNION ALL SELECT d, symbol, date, 'low', low FROM dl),
latest AS (SELECT d, symbol, field, v, date FROM long WHERE v IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY d, symbol, field ORDER BY date DESC) = 1),
fields AS (SELECT unnest(['close', 'high', 'low']) AS field)
SELECT fields.field, a.d AS date, u.column_name AS symbol,
       CAST(round(l.v, 6) AS DECIMAL(18, 6)) AS value, l.date AS source_date
FROM at_d a CROSS JOIN u CROSS JOIN fields
LEFT JOIN latest l ON l.d = a.d AND l.symbol = u.yf_ticker AND l.field = fields.field
