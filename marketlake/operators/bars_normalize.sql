-- Bars with all four prices, minute-floored time, integer volume (missing as 0).
SELECT symbol, interval, date_trunc('minute', ts) AS ts, open, high, low, close,
       CASE WHEN volume IS NULL OR (volume::VARCHAR ILIKE '%nan%') THEN 0 ELSE CAST(trunc(volume) AS BIGINT) END AS volume,
       polled_at
FROM interval_bars
WHERE open IS NOT NULL AND NOT (open::VARCHAR ILIKE '%nan%') AND high IS NOT NULL AND NOT (high::VARCHAR ILIKE '%nan%')
  AND low IS NOT NULL AND NOT (low::VARCHAR ILIKE '%nan%') AND close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%')
