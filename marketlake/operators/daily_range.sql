-- High minus low over the 60 latest dates with both rows, for the first listed symbol with prices.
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
sym AS (SELECT column_name FROM u WHERE column_name IN (SELECT symbol FROM prices) ORDER BY line_no LIMIT 1),
h AS (SELECT date, value AS high FROM prices WHERE field = 'high' AND symbol = (SELECT column_name FROM sym)),
l AS (SELECT date, value AS low FROM prices WHERE field = 'low' AND symbol = (SELECT column_name FROM sym))
SELECT date, high, low, high - low AS range FROM h JOIN l USING (date) ORDER BY date DESC LIMIT 60
