-- New security master from the symbol list and provider profiles.
WITH t AS (
  SELECT line_no, regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker,
         regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS alias FROM universe),
c AS (
  SELECT *, CASE WHEN alias = '^GSPC' THEN 'sp500' WHEN alias = '^NDX' THEN 'nasdaq100'
                 WHEN alias = '^DJI' THEN 'dow'
                 WHEN regexp_matches(translate(lower(alias), '- ^', '__'), '^[0-9]')
                   THEN 't_' || translate(lower(alias), '- ^', '__')
                 ELSE translate(lower(alias), '- ^', '__') END AS column_name
  FROM t WHERE yf_ticker <> '' AND alias <> ''),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY line_no) = 1),
u AS (SELECT yf_ticker, min(line_no) AS first_line, arg_max(column_name, line_no) AS column_name FROM k GROUP BY yf_ticker),
pr AS (SELECT symbol, CASE WHEN long_name IS NULL OR long_name = '' THEN short_name ELSE long_name END AS name, exchange FROM profiles),
new AS (SELECT u.*, row_number() OVER (ORDER BY first_line) AS rk FROM u WHERE yf_ticker NOT IN (SELECT yf_ticker FROM securities))
SELECT s.security_id, s.yf_ticker, coalesce(u.column_name, s.column_name) AS column_name,
       CASE WHEN u.yf_ticker IS NOT NULL THEN coalesce(pr.name, s.company_name) ELSE s.company_name END AS company_name,
       CASE WHEN u.yf_ticker IS NOT NULL THEN coalesce(pr.exchange, s.exchange) ELSE s.exchange END AS exchange,
       s.is_active
FROM securities s LEFT JOIN u USING (yf_ticker) LEFT JOIN pr ON pr.symbol = s.yf_ticker
UNION ALL
SELECT (SELECT coalesce(max(security_id), 0) FROM securities) + n.rk, n.yf_ticker, n.column_name,
       pr.name, pr.exchange, true
FROM new n LEFT JOIN pr ON pr.symbol = n.yf_ticker
