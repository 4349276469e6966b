-- Display name and source of listed symbols that had polled bars.
WITH books AS (SELECT * FROM workbook_rows WHERE filename LIKE 'Muestra%' AND filename LIKE '%.xlsx'),
newest AS (SELECT filename FROM books ORDER BY modified_at DESC, filename DESC LIMIT 1),
names AS (SELECT ticker, arg_min(name, row_no) AS name FROM books
          WHERE filename = (SELECT filename FROM newest) AND ticker IS NOT NULL AND name IS NOT NULL
          GROUP BY ticker),
u AS (SELECT line_no, regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker,
             regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS alias FROM universe),
f AS (SELECT * FROM u WHERE yf_ticker <> '' AND alias <> ''
      QUALIFY row_number() OVER (PARTITION BY yf_ticker ORDER BY line_no) = 1)
SELECT f.yf_ticker AS symbol, coalesce(n.name, f.alias) AS name, 'yahoo' AS source
FROM f LEFT JOIN names n ON n.ticker = f.alias
WHERE f.yf_ticker IN (SELECT DISTINCT symbol FROM interval_bars)
