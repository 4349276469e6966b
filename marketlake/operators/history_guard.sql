-- Live-mode status of every feed row for 2025-11-28.
SELECT symbol, date, polled_at,
       CASE WHEN date >= DATE '2025-11-28' THEN 'accepted' ELSE 'blocked_historical' END AS status
FROM daily_bars
