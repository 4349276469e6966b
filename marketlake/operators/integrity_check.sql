-- Violations of key, unique, not-null, length and reference rules.
WITH d AS (
  SELECT 'securities' AS t, 'pk' AS r, (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM securities GROUP BY security_id)) AS v
  UNION ALL SELECT 'securities', 'unique_yf_ticker', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM securities WHERE yf_ticker IS NOT NULL GROUP BY yf_ticker))
  UNION ALL SELECT 'securities', 'unique_column_name', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM securities WHERE column_name IS NOT NULL GROUP BY column_name))
  UNION ALL SELECT 'securities', 'not_null', (SELECT count(*) FROM securities WHERE yf_ticker IS NULL OR column_name IS NULL OR is_active IS NULL)
  UNION ALL SELECT 'securities', 'len_yf_ticker', (SELECT count(*) FROM securities WHERE length(yf_ticker) > 20)
  UNION ALL SELECT 'securities', 'len_column_name', (SELECT count(*) FROM securities WHERE length(column_name) > 50)
  UNION ALL SELECT 'securities', 'len_exchange', (SELECT count(*) FROM securities WHERE length(exchange) > 20)
  UNION ALL SELECT 'adjusted_prices', 'pk', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM adjusted_prices GROUP BY security_id, date))
  UNION ALL SELECT 'adjusted_prices', 'fk_security', (SELECT count(*) FROM adjusted_prices a WHERE NOT EXISTS (SELECT 1 FROM securities s WHERE s.security_id = a.security_id))
  UNION ALL SELECT 'prices', 'pk', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM prices GROUP BY field, date, symbol))
  UNION ALL SELECT 'bars', 'pk', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM bars GROUP BY symbol, interval, ts))
  UNION ALL SELECT 'bars', 'not_null', (SELECT count(*) FROM bars WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL)
  UNION ALL SELECT 'files_processed', 'pk', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM files_processed GROUP BY filename)))
SELECT t AS table_name, r AS rule, CAST(v AS BIGINT) AS violations FROM d
