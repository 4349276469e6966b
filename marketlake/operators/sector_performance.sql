-- Daily return of each sector, weighted by the market values of the newest workbook before the day.
WITH facts AS (
  SELECT * FROM (
WITH f AS (SELECT DISTINCT filename, regexp_extract(filename, '([0-9]{6})', 1) AS d FROM workbook_rows
           WHERE regexp_full_match(filename, 'Muestra_[0-9]{6}\.xlsx')),
p AS (SELECT filename,
             try_cast(CAST(CASE WHEN CAST(substr(d, 1, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                           + CAST(substr(d, 1, 2) AS INTEGER) AS VARCHAR)
                      || '-' || substr(d, 3, 2) || '-' || substr(d, 5, 2) AS DATE) AS date
      FROM f)
SELECT w.filename, w.row_no, p.date, regexp_replace(w.ticker, '^\s+|\s+$', '', 'g') AS ticker, w.isin, w.gics_sector,
  CASE WHEN in_sp500 IS NULL THEN false WHEN in_sp500.number IS NOT NULL THEN NOT (in_sp500.number::VARCHAR ILIKE '%nan%') AND in_sp500.number <> 0
       WHEN in_sp500.text IS NOT NULL THEN length(in_sp500.text) > 0 ELSE false END AS in_sp500,
  CASE WHEN in_dji IS NULL THEN false WHEN in_dji.number IS NOT NULL THEN NOT (in_dji.number::VARCHAR ILIKE '%nan%') AND in_dji.number <> 0
       WHEN in_dji.text IS NOT NULL THEN length(in_dji.text) > 0 ELSE false END AS in_dji,
  CASE WHEN in_nasdaq100 IS NULL THEN false WHEN in_nasdaq100.number IS NOT NULL THEN NOT (in_nasdaq100.number::VARCHAR ILIKE '%nan%') AND in_nasdaq100.number <> 0
       WHEN in_nasdaq100.text IS NOT NULL THEN length(in_nasdaq100.text) > 0 ELSE false END AS in_nasdaq100,
  CASE WHEN regexp_full_match(regexp_replace(market_cap, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN try_cast(CAST(regexp_replace(market_cap, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(38, 10)) END AS market_cap,
  CASE WHEN regexp_full_match(regexp_replace(pe, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN try_cast(CAST(regexp_replace(pe, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(38, 10)) END AS pe,
  CASE WHEN regexp_full_match(regexp_replace(pb, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN try_cast(CAST(regexp_replace(pb, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(38, 10)) END AS pb
FROM workbook_rows w JOIN p USING (filename)
WHERE p.date IS NOT NULL AND w.ticker IS NOT NULL AND regexp_replace(w.ticker, '^\s+|\s+$', '', 'g') <> '')
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_no DESC) = 1),
listed AS (SELECT yf_ticker, arg_min(alias, ordinal) AS ticker FROM (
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
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS ordinal, line_no, yf_ticker, alias, column_name
FROM k) GROUP BY yf_ticker),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM adjusted_prices)),
p AS (SELECT security_id, date, i, CAST(adj_close AS DOUBLE) AS c FROM adjusted_prices JOIN cal USING (date) WHERE adj_close > 0),
r AS (SELECT a.security_id, a.date, a.c / b.c - 1 AS r, (SELECT max(f.date) FROM facts f WHERE f.date < a.date) AS snapshot
      FROM p a JOIN p b ON a.security_id = b.security_id AND b.i = a.i - 1)
SELECT r.date, f.gics_sector, r.snapshot, count(*), sum(r.r * f.market_cap::DOUBLE) / sum(f.market_cap::DOUBLE)
FROM r JOIN securities s USING (security_id) JOIN listed l ON l.yf_ticker = s.yf_ticker
JOIN facts f ON f.ticker = l.ticker AND f.date = r.snapshot
WHERE f.gics_sector IS NOT NULL AND f.market_cap > 0
GROUP BY r.date, f.gics_sector, r.snapshot
