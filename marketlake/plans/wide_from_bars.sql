-- Stored prices with close dates rebuilt from the last bar close per listed symbol and UTC day.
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
d AS (SELECT symbol, CAST(ts AS DATE) AS date, arg_max(close, ts) AS close FROM bars
      WHERE close IS NOT NULL AND symbol IN (SELECT yf_ticker FROM u) GROUP BY symbol, CAST(ts AS DATE)),
dates AS (SELECT DISTINCT date FROM d)
SELECT field, date, symbol, value FROM prices
WHERE NOT (field = 'close' AND date IN (SELECT date FROM dates))
UNION ALL
SELECT 'close', x.date, u.column_name, CAST(d.close AS DECIMAL(18, 6))
FROM dates x CROSS JOIN u LEFT JOIN d ON d.date = x.date AND d.symbol = u.yf_ticker
