-- What each batch load is offered on the given tables, and how much of it is new, updated or left alone.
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
u AS (SELECT DISTINCT yf_ticker FROM (SELECT * FROM u1 QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY line_no) = 1) AS l),
m AS (SELECT yf_ticker IN (SELECT yf_ticker FROM securities) AS known, yf_ticker IN (SELECT symbol FROM profiles) AS profiled FROM u),
d AS (SELECT DISTINCT date FROM daily_bars WHERE polled_at < TIMESTAMPTZ '2025-11-28 00:00:00+00'
      AND date >= DATE '2024-11-28' AND date < DATE '2025-11-28' AND symbol IN (SELECT yf_ticker FROM u)),
w AS (SELECT t.table_name, d.date, EXISTS (SELECT 1 FROM prices p WHERE p.field = t.field AND p.date = d.date) AS known
      FROM (VALUES ('closing_prices', 'close'), ('high_prices', 'high'), ('low_prices', 'low')) AS t(table_name, field)
      LEFT JOIN d ON true),
f AS (SELECT symbol, date, close, adj_close FROM daily_bars
      WHERE polled_at < TIMESTAMPTZ '2025-11-29 00:00:00+00' AND date BETWEEN DATE '2024-11-28' AND DATE '2025-11-28'
      QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY polled_at DESC) = 1),
a AS (SELECT f.date, EXISTS (SELECT 1 FROM adjusted_prices p WHERE p.security_id = s.security_id AND p.date = f.date) AS known
      FROM f JOIN securities s ON s.yf_ticker = f.symbol
      WHERE close <> 0 AND NOT close::VARCHAR ILIKE '%nan%' AND NOT adj_close::VARCHAR ILIKE '%nan%'),
b AS (SELECT DISTINCT symbol, interval, polled_at, date_trunc('minute', ts) AS ts FROM interval_bars
      WHERE NOT open::VARCHAR ILIKE '%nan%' AND NOT high::VARCHAR ILIKE '%nan%'
        AND NOT low::VARCHAR ILIKE '%nan%' AND NOT close::VARCHAR ILIKE '%nan%'),
k AS (SELECT b.ts, b.ts <= coalesce(greatest(
               (SELECT max(e.ts) FROM b e WHERE e.symbol = b.symbol AND e.interval = b.interval AND e.polled_at < b.polled_at),
               (SELECT max(o.ts) FROM bars o WHERE o.symbol = b.symbol AND o.interval = b.interval)),
             TIMESTAMPTZ '1900-01-01 00:00:00+00') AS known FROM b)
SELECT 'securities_merge', 'securities', count(*), count_if(NOT known), count_if(known), 0, count_if(NOT profiled), NULL::DATE, NULL::DATE FROM m
UNION ALL
SELECT 'wide_backfill', table_name, count(date), count_if(NOT known AND date IS NOT NULL), 0, count_if(known AND date IS NOT NULL), NULL,
       min(date), max(date) FROM w GROUP BY table_name
UNION ALL
SELECT 'adjusted_backfill', 'adjusted_prices', count(*), count_if(NOT known), 0, count_if(known), NULL, min(date), max(date) FROM a
UNION ALL
SELECT 'adjusted_refresh', 'adjusted_prices', count(*), count_if(NOT known), count_if(known), 0, NULL, min(date), max(date) FROM a
UNION ALL
SELECT 'bars_ingest', 'bars', count(*), count_if(NOT known), 0, count_if(known), NULL,
       CAST(min(ts) AT TIME ZONE 'UTC' AS DATE), CAST(max(ts) AT TIME ZONE 'UTC' AS DATE) FROM k
