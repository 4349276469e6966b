-- Listed symbols covered by the download at 2025-11-28 21:00 UTC.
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
dl AS (SELECT p.symbol, p.date, CASE WHEN p.close::VARCHAR ILIKE '%nan%' THEN NULL ELSE p.close END AS close
       FROM polls p JOIN last USING (symbol, polled_at)),
fetched AS (SELECT DISTINCT symbol FROM dl WHERE close IS NOT NULL AND symbol IN (SELECT yf_ticker FROM u))
SELECT (SELECT count(*) FROM u) AS universe, (SELECT count(*) FROM fetched) AS fetched,
       (SELECT count(*) FROM u) - (SELECT count(*) FROM fetched) AS failed,
       CAST(round(100.0 * (SELECT count(*) FROM fetched) / (SELECT count(*) FROM u), 2) AS DECIMAL(5, 2)) AS success_rate,
       (SELECT min(date) FROM dl WHERE symbol IN (SELECT symbol FROM fetched)) AS first_date,
       (SELECT max(date) FROM dl WHERE symbol IN (SELECT symbol FROM fetched)) AS last_date
