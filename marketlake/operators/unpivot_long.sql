-- Close matrix back in long form: every close date by listed column name, NULL cells kept.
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
d AS (SELECT DISTINCT date FROM prices WHERE field = 'close')
SELECT d.date,
       CASE WHEN u.column_name LIKE 'slope\_%' ESCAPE '\' THEN 'Slope ' || upper(substr(u.column_name, 7))
            ELSE upper(u.column_name) END AS label,
       p.value
FROM d CROSS JOIN u LEFT JOIN prices p ON p.field = 'close' AND p.date = d.date AND p.symbol = u.column_name
