-- Stored closes more than 0.01 away from the close of the provider's newest poll that has one.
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
f AS (SELECT symbol, date, CAST(round(close, 6) AS DECIMAL(18, 6)) AS provider_close
      FROM daily_bars WHERE close IS NOT NULL AND NOT close::VARCHAR ILIKE '%nan%'
      QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1),
s AS (SELECT 'closing_prices' AS table_name, u.column_name, p.date, u.yf_ticker, p.value AS stored_close
      FROM prices p JOIN u ON u.column_name = p.symbol WHERE p.field = 'close'
      UNION ALL
      SELECT 'adjusted_prices', s.column_name, a.date, s.yf_ticker, a.raw_close
      FROM adjusted_prices a JOIN securities s USING (security_id))
SELECT s.table_name, s.column_name, s.date, s.yf_ticker, s.stored_close, f.provider_close, s.stored_close - f.provider_close
FROM s JOIN f ON f.symbol = s.yf_ticker AND f.date = s.date
WHERE abs(s.stored_close - f.provider_close) > 0.01
