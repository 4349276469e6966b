-- New, late and rejected bars of each counted poll.
WITH counted AS (
  SELECT DISTINCT * FROM interval_bars
  WHERE "interval" = '1d' OR (isodow(polled_at) <= 5 AND hour(polled_at) * 60 + minute(polled_at) BETWEEN 14 * 60 + 30 AND 21 * 60 - 1)),
judged AS (
  SELECT *, coalesce(open::VARCHAR = 'nan', true) OR coalesce(high::VARCHAR = 'nan', true) OR coalesce(low::VARCHAR = 'nan', true) OR coalesce(close::VARCHAR = 'nan', true) AS bad
  FROM counted),
polls AS (SELECT symbol, "interval", polled_at, count(*) FILTER (bad) AS rejected,
                 max(date_trunc('minute', ts)) FILTER (NOT bad) AS newest FROM judged GROUP BY ALL),
stored AS (SELECT symbol, "interval", max(ts) AS ts FROM bars GROUP BY ALL),
marks AS (
  SELECT p.*, greatest(s.ts, max(newest) OVER (PARTITION BY p.symbol, p."interval" ORDER BY polled_at
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM polls p LEFT JOIN stored s ON s.symbol = p.symbol AND s."interval" = p."interval"),
found AS (SELECT DISTINCT symbol, "interval", polled_at, date_trunc('minute', ts) AS ts FROM judged WHERE NOT bad)
SELECT m.symbol, m."interval", m.polled_at, any_value(m.mark),
       count(f.ts) FILTER (m.mark IS NULL OR f.ts > m.mark), count(f.ts) FILTER (f.ts <= m.mark), any_value(m.rejected)
FROM marks m LEFT JOIN found f ON f.symbol = m.symbol AND f."interval" = m."interval" AND f.polled_at = m.polled_at
GROUP BY m.symbol, m."interval", m.polled_at
