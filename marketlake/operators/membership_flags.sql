-- Index-membership cells read by truthiness.
SELECT filename, row_no,
  CASE WHEN in_dji IS NULL THEN false WHEN in_dji.number IS NOT NULL THEN NOT (in_dji.number::VARCHAR ILIKE '%nan%') AND in_dji.number <> 0
       WHEN in_dji.text IS NOT NULL THEN length(in_dji.text) > 0 ELSE false END AS in_dji,
  CASE WHEN in_sp500 IS NULL THEN false WHEN in_sp500.number IS NOT NULL THEN NOT (in_sp500.number::VARCHAR ILIKE '%nan%') AND in_sp500.number <> 0
       WHEN in_sp500.text IS NOT NULL THEN length(in_sp500.text) > 0 ELSE false END AS in_sp500,
  CASE WHEN in_nasdaq100 IS NULL THEN false WHEN in_nasdaq100.number IS NOT NULL THEN NOT (in_nasdaq100.number::VARCHAR ILIKE '%nan%') AND in_nasdaq100.number <> 0
       WHEN in_nasdaq100.text IS NOT NULL THEN length(in_nasdaq100.text) > 0 ELSE false END AS in_nasdaq100
FROM workbook_rows
