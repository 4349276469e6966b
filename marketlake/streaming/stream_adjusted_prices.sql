-- Adjusted rows of every counted poll's newest day after all polls: values from the latest
-- covering poll, raw close from the stored row or else the earliest covering poll.
WITH counted AS (
  SELECT * FROM daily_bars
  WHERE isodow(polled_at) <= 5 AND hour(polled_at) * 60 + minute(polled_at) BETWEEN 870 AND 1259),
newest AS (SELECT polled_at, max(date) AS date FROM counted GROUP BY polled_at),
rows AS (
  SELECT DISTINCT c.symbol, c.date, c.polled_at,
         CASE WHEN c.close::VARCHAR ILIKE '%nan%' THEN NULL ELSE c.close END AS close,
         CASE WHEN c.adj_close::VARCHAR ILIKE '%nan%' THEN NULL ELSE c.adj_close END AS adj_close,
         CASE WHEN c.volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE c.volume END AS volume
  FROM counted c JOIN newest n USING (polled_at, date)),
adj AS (
  SELECT s.security_id, r.date, r.polled_at, CAST(round_even(r.close, 6) AS DECIMAL(18, 6)) AS raw_close,
         CAST(round_even(r.adj_close / r.close, 10) AS DECIMAL(18, 10)) AS adj_factor,
         CAST(round_even(r.adj_close, 6) AS DECIMAL(18, 6)) AS adj_close,
         CAST(trunc(r.volume) AS BIGINT) AS volume
  FROM rows r JOIN securities s ON s.yf_ticker = r.symbol
  WHERE r.close IS NOT NULL AND r.adj_close IS NOT NULL AND r.close <> 0),
per_key AS (
  SELECT security_id, date, arg_min(raw_close, polled_at) AS first_raw,
         max(polled_at) AS last_polled FROM adj GROUP BY security_id, date),
last AS (SELECT a.* FROM adj a JOIN per_key k ON a.security_id = k.security_id AND a.date = k.date
         AND a.polled_at = k.last_polled),
merged AS (
  SELECT coalesce(l.security_id, t.security_id) AS security_id, coalesce(l.date, t.date) AS date,
         CASE WHEN t.security_id IS NOT NULL THEN t.raw_close ELSE k.first_raw END AS raw_close,
         CASE WHEN l.security_id IS NOT NULL THEN l.adj_factor ELSE t.adj_factor END AS adj_factor,
         CASE WHEN l.security_id IS NOT NULL THEN l.adj_close ELSE t.adj_close END AS adj_close,
         CASE WHEN l.security_id IS NOT NULL THEN l.volume ELSE t.volume END AS volume
  FROM last l JOIN per_key k ON k.security_id = l.security_id AND k.date = l.date
  FULL OUTER JOIN (SELECT * FROM adjusted_prices WHERE date IN (SELECT date FROM adj)) t
    ON t.security_id = l.security_id AND t.date = l.date)
SELECT * FROM merged
