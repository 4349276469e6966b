-- Bars stamped Monday to Friday, 14:30 <= time < 21:00 UTC.
SELECT symbol, interval, ts, close, polled_at FROM interval_bars
WHERE isodow(ts) <= 5 AND hour(ts) * 60 + minute(ts) >= 870 AND hour(ts) * 60 + minute(ts) < 1260
