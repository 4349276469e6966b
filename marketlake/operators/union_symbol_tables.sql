-- Bars of listed symbols tagged with alias and table-style name.
WITH t AS (
  SELECT line_no, regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker,
         regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS alias
  FROM universe),
c AS (
  SELECT *, CASE WHEN alias = '^GSPC' THEN 'sp500' WHEN alias = '^NDX' THEN 'nasdaq100'
                 WHEN alias = '^DJI' THEN 'dow'
                 WHEN regexp_matches(translate(lower(alias), '- ^', '__'), '^[0-9]')
                   THEN 't_' || translate(lower(alias), '- ^', '__')
                 ELSE translate(lower(alias), '- ^', '__') END AS column_name
  FROM t WHERE yf_ticker <> '' AND alias <> ''),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY line_no) = 1)
SELECT CASE WHEN regexp_matches(translate(lower(k.alias), '- ', '__'), '^[0-9]')
            THEN 't_' || translate(lower(k.alias), '- ', '__') ELSE translate(lower(k.alias), '- ', '__') END AS table_name,
       k.alias, b.interval, b.ts, b.close, b.volume
FROM bars b JOIN k ON b.symbol = k.yf_ticker
