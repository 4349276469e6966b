-- Landed bars, days, workbooks and workbook rows that the loads turn away, with the first reason that applies.
WITH bad_bars AS (
  SELECT DISTINCT ON (symbol, interval, ts, polled_at) symbol, interval, ts, polled_at,
         count(*) OVER (PARTITION BY symbol, interval, ts, polled_at) AS n
  FROM interval_bars WHERE coalesce(open::VARCHAR ILIKE '%nan%' OR high::VARCHAR ILIKE '%nan%' OR low::VARCHAR ILIKE '%nan%' OR close::VARCHAR ILIKE '%nan%', true)),
days AS (
  SELECT symbol, date, polled_at, count(*) AS n,
         any_value(CASE WHEN coalesce(close::VARCHAR ILIKE '%nan%', true) THEN 'missing_close' WHEN coalesce(adj_close::VARCHAR ILIKE '%nan%', true) THEN 'missing_adj_close'
                        WHEN close = 0 THEN 'zero_close' END) AS reason
  FROM daily_bars WHERE symbol IN (SELECT yf_ticker FROM securities) GROUP BY symbol, date, polled_at),
w AS (
  SELECT filename, row_no, nullif(regexp_replace(ticker, '^\s+|\s+$', '', 'g'), '') AS ticker,
         CASE WHEN NOT regexp_full_match(filename, 'Muestra_[0-9]{6}\.xlsx') THEN 'bad_name'
              WHEN try_cast('20' || substr(filename, 9, 2) || '-' || substr(filename, 11, 2) || '-' || substr(filename, 13, 2) AS DATE) IS NULL
                THEN 'bad_date' END AS reason
  FROM workbook_rows),
cells AS (
  SELECT filename, row_no, ticker, CASE WHEN ticker IS NULL THEN 'blank_ticker'
           WHEN row_no < max(row_no) OVER (PARTITION BY filename, ticker) THEN 'repeated_ticker' END AS reason
  FROM w WHERE reason IS NULL)
SELECT 'interval_bars', 'missing_price', symbol, NULL::DATE, interval, ts, polled_at, NULL, NULL::INTEGER, n FROM bad_bars
UNION ALL SELECT 'daily_bars', reason, symbol, date, NULL, NULL, polled_at, NULL, NULL, n FROM days WHERE reason IS NOT NULL
UNION ALL SELECT 'workbook_file', reason, NULL, NULL, NULL, NULL, NULL, filename, NULL, count(*) FROM w WHERE reason IS NOT NULL GROUP BY filename, reason
UNION ALL SELECT 'workbook_row', reason, ticker, NULL, NULL, NULL, NULL, filename, row_no, count(*) FROM cells WHERE reason IS NOT NULL GROUP BY ALL
