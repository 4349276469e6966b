-- Listed symbols that each poll in market hours brought for each stored price table.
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
u AS (SELECT yf_ticker, column_name, yf_ticker IN (SELECT yf_ticker FROM securities) AS known
      FROM u1 QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY line_no) = 1),
polls AS (
  SELECT symbol, date, polled_at, CASE WHEN high::VARCHAR <> 'nan' THEN high END AS high, CASE WHEN low::VARCHAR <> 'nan' THEN low END AS low,
         CASE WHEN close::VARCHAR <> 'nan' THEN close END AS close, CASE WHEN adj_close::VARCHAR <> 'nan' THEN adj_close END AS adj_close,
         max(date) OVER (PARTITION BY polled_at) AS newest
  FROM daily_bars
  WHERE isodow(polled_at) <= 5 AND hour(polled_at) * 60 + minute(polled_at) BETWEEN 14 * 60 + 30 AND 21 * 60 - 1),
runs AS (SELECT DISTINCT polled_at, newest FROM polls),
brought AS (
  SELECT polled_at, symbol, 'closing_prices' AS table_name FROM polls WHERE close IS NOT NULL
  UNION SELECT polled_at, symbol, 'high_prices' FROM polls WHERE high IS NOT NULL
  UNION SELECT polled_at, symbol, 'low_prices' FROM polls WHERE low IS NOT NULL
  UNION SELECT polled_at, symbol, 'adjusted_prices' FROM polls
        WHERE date = newest AND adj_close IS NOT NULL AND close <> 0 AND symbol IN (SELECT yf_ticker FROM securities)),
counts AS (
  SELECT r.polled_at, t.table_name, CASE t.table_name WHEN 'adjusted_prices' THEN r.newest ELSE r.polled_at::DATE END AS target_date,
         (SELECT count(*) FROM u) AS listed,
         (SELECT count(*) FROM u WHERE known OR t.table_name <> 'adjusted_prices') AS expected,
         (SELECT count(*) FROM u JOIN brought b ON b.symbol = u.yf_ticker
          WHERE b.polled_at = r.polled_at AND b.table_name = t.table_name) AS fetched
  FROM runs r, (VALUES ('closing_prices'), ('high_prices'), ('low_prices'), ('adjusted_prices')) t(table_name))
SELECT polled_at, table_name, target_date, listed, fetched, expected - fetched,
       CAST(round(100.0 * fetched / nullif(listed, 0), 2) AS DECIMAL(5, 2))
FROM counts
