-- UTC date span and row count of polled bars per symbol and interval.
SELECT symbol, interval, min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date,
       strftime(min(CAST(ts AS DATE)), '%Y-%m-%d') || ' to ' || strftime(max(CAST(ts AS DATE)), '%Y-%m-%d') AS label,
       count(*) AS rows
FROM interval_bars GROUP BY symbol, interval
