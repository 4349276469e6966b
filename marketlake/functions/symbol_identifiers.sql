-- The table, column, slope and snapshot styles of every distinct alias.
WITH a AS (
  SELECT DISTINCT regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS alias FROM universe
  WHERE ticker IS NOT NULL),
s AS (
  SELECT alias, translate(lower(alias), '- ', '__') AS tb, translate(lower(alias), '- ^', '__') AS cl,
         translate(lower(alias), '- .^', '___') AS sl
  FROM a WHERE alias <> '')
SELECT alias,
  CASE WHEN regexp_matches(tb, '^[0-9]') THEN 't_' || tb ELSE tb END AS table_style,
  CASE WHEN alias = '^GSPC' THEN 'sp500' WHEN alias = '^NDX' THEN 'nasdaq100' WHEN alias = '^DJI' THEN 'dow'
       WHEN regexp_matches(cl, '^[0-9]') THEN 't_' || cl ELSE cl END AS column_style,
  CASE WHEN alias = '^GSPC' THEN 'sp500' WHEN alias = '^NDX' THEN 'nasdaq100' WHEN alias = '^DJI' THEN 'dow'
       WHEN regexp_matches(sl, '^[0-9]') THEN 't_' || sl ELSE sl END AS slope_style,
  lower(regexp_replace(alias, '[^a-zA-Z0-9_]', '_', 'g')) AS snapshot_style
FROM s
