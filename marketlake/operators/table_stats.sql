-- Rows, first and last date and securities with a value per stored price table.
WITH w AS (
  SELECT n.table_name, n.field FROM (VALUES ('closing_prices', 'close'), ('high_prices', 'high'),
                                            ('low_prices', 'low')) AS n(table_name, field))
SELECT w.table_name, count(DISTINCT p.date) AS rows, min(p.date) AS first_date, max(p.date) AS last_date,
       count(DISTINCT CASE WHEN p.value IS NOT NULL THEN p.symbol END) AS securities
FROM w LEFT JOIN prices p ON p.field = w.field GROUP BY w.table_name
UNION ALL
SELECT 'adjusted_prices', count(*), min(date), max(date),
       count(DISTINCT CASE WHEN adj_close IS NOT NULL THEN security_id END)
FROM adjusted_prices
