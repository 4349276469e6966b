-- Rows of the newest date of the download seen at 2025-11-28 20:58 UTC.
WITH polls AS (SELECT * FROM daily_bars WHERE polled_at <= TIMESTAMPTZ '2025-11-28 20:58:00+00'),
last AS (SELECT symbol, max(polled_at) AS polled_at FROM polls GROUP BY symbol),
dl AS (SELECT DISTINCT p.symbol, p.date,
              CASE WHEN (p.close::VARCHAR ILIKE '%nan%') THEN NULL ELSE p.close END AS close,
              CASE WHEN (p.adj_close::VARCHAR ILIKE '%nan%') THEN NULL ELSE p.adj_close END AS adj_close,
              CASE WHEN (p.volume::VARCHAR ILIKE '%nan%') THEN NULL ELSE p.volume END AS volume
       FROM polls p JOIN last USING (symbol, polled_at))
SELECT * FROM dl WHERE date = (SELECT max(date) FROM dl)
