-- Polled bars newer than the greatest ts of stored bars and earlier polls of their key.
WITH n AS (
  SELECT symbol, interval, date_trunc('minute', ts) AS ts, ts AS orig_ts, open, high, low, close,
         CASE WHEN volume IS NULL OR (volume::VARCHAR ILIKE '%nan%') THEN 0 ELSE CAST(trunc(volume) AS BIGINT) END AS volume,
         polled_at
  FROM interval_bars
  WHERE open IS NOT NULL AND NOT (open::VARCHAR ILIKE '%nan%') AND high IS NOT NULL AND NOT (high::VARCHAR ILIKE '%nan%')
    AND low IS NOT NULL AND NOT (low::VARCHAR ILIKE '%nan%') AND close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%')),
one AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY symbol, interval, polled_at, ts ORDER BY orig_ts DESC) = 1),
polls AS (SELECT symbol, interval, polled_at, max(ts) AS poll_max FROM one GROUP BY ALL),
marks AS (
  SELECT p.symbol, p.interval, p.polled_at,
         greatest(coalesce(max(e.poll_max), TIMESTAMPTZ '0001-01-01 00:00:00+00'),
                  coalesce((SELECT max(b.ts) FROM bars b WHERE b.symbol = p.symbol AND b.interval = p.interval),
                           TIMESTAMPTZ '0001-01-01 00:00:00+00')) AS mark
  FROM polls p LEFT JOIN polls e ON e.symbol = p.symbol AND e.interval = p.interval AND e.polled_at < p.polled_at
  GROUP BY p.symbol, p.interval, p.polled_at)
SELECT o.symbol, o.interval, o.ts, CAST(round(o.open, 6) AS DECIMAL(18, 6)) AS open,
       CAST(round(o.high, 6) AS DECIMAL(18, 6)) AS high, CAST(round(o.low, 6) AS DECIMAL(18, 6)) AS low,
       CAST(round(o.close, 6) AS DECIMAL(18, 6)) AS close, o.volume
FROM one o JOIN marks m USING (symbol, interval, polled_at)
WHERE o.ts > m.mark
