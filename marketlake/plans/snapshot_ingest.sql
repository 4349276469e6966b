-- Typed snapshot rows of unprocessed dated workbooks, the greatest row winning per (ticker, date).
WITH f AS (SELECT DISTINCT filename, regexp_extract(filename, '([0-9]{6})', 1) AS d FROM workbook_rows
           WHERE regexp_full_match(filename, 'Muestra_[0-9]{6}\.xlsx')
             AND filename NOT IN (SELECT filename FROM files_processed WHERE filename IS NOT NULL)),
p AS (SELECT filename,
             try_cast(CAST(CASE WHEN CAST(substr(d, 1, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                           + CAST(substr(d, 1, 2) AS INTEGER) AS VARCHAR)
                      || '-' || substr(d, 3, 2) || '-' || substr(d, 5, 2) AS DATE) AS date
      FROM f),
r AS (
SELECT w.row_no, regexp_replace(w.ticker, '^\s+|\s+$', '', 'g') AS ticker, p.date, w.isin, w.name,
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
SELECT ticker, date, isin, name, in_sp500, in_dji, in_nasdaq100, market_cap, pe, pb FROM r
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_no DESC) = 1
