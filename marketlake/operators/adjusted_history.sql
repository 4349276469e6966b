-- The first listed symbol's 252 latest adjusted rows with its master data.
WITH first AS (
  SELECT regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker FROM universe
  WHERE regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(ticker, '^\s+|\s+$', '', 'g') <> ''
  ORDER BY line_no LIMIT 1)
SELECT p.date, s.yf_ticker, s.company_name, p.adj_close, p.volume
FROM adjusted_prices p JOIN securities s USING (security_id)
WHERE s.yf_ticker = (SELECT yf_ticker FROM first)
ORDER BY p.date DESC LIMIT 252
