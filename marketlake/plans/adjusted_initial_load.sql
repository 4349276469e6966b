-- Adjusted table after rebuilding the master and an insert-only year backfill.
WITH t0 AS (
  SELECT line_no, regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker,
         regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS alias FROM universe),
c AS (
  SELECT *, CASE WHEN alias = '^GSPC' THEN 'sp500' WHEN alias = '^NDX' THEN 'nasdaq100'
                 WHEN alias = '^DJI' THEN 'dow'
                 WHEN regexp_matches(translate(lower(alias), '- ^', '__'), '^[0-9]')
                   THEN 't_' || translate(lower(alias), '- ^', '__')
                 ELSE translate(lower(alias), '- ^', '__') END AS column_name
  FROM t0 WHERE yf_ticker <> '' AND alias <> ''),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY line_no) = 1),
u AS (SELECT yf_ticker, min(line_no) AS first_line FROM k GROUP BY yf_ticker),
new AS (SELECT u.*, row_number() OVER (ORDER BY first_line) AS rk FROM u WHERE yf_ticker NOT IN (SELECT yf_ticker FROM securities)),
master AS (SELECT security_id, yf_ticker FROM securities
           UNION ALL SELECT (SELECT coalesce(max(security_id), 0) FROM securities) + rk, yf_ticker FROM new),
f AS (
  SELECT symbol, date,
         CASE WHEN close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN adj_close::VARCHAR ILIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE volume END AS volume
  FROM daily_bars WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1),
a AS (
  SELECT m.security_id, f.date, CAST(round_even(f.close, 6) AS DECIMAL(18, 6)) AS raw_close,
         CAST(round_even(f.adj_close / f.close, 10) AS DECIMAL(18, 10)) AS adj_factor,
         CAST(round_even(f.adj_close, 6) AS DECIMAL(18, 6)) AS adj_close,
         CAST(trunc(f.volume) AS BIGINT) AS volume
  FROM f JOIN master m ON m.yf_ticker = f.symbol
  WHERE f.close IS NOT NULL AND f.adj_close IS NOT NULL AND f.close <> 0
    AND f.date BETWEEN DATE '2024-11-28' AND DATE '2025-11-28')
SELECT security_id, date, raw_close, adj_factor, adj_close, volume FROM adjusted_prices
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM adjusted_prices p WHERE p.security_id = a.security_id AND p.date = a.date)
