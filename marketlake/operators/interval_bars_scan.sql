-- 1m bars of the day before 2025-11-28 23:59:59 UTC, newest poll per bar.
SELECT symbol, interval, ts, open, high, low, close, volume, polled_at FROM interval_bars
WHERE interval = '1m' AND polled_at <= TIMESTAMPTZ '2025-11-28 23:59:59+00'
  AND ts > TIMESTAMPTZ '2025-11-27 23:59:59+00' AND ts <= TIMESTAMPTZ '2025-11-28 23:59:59+00'
QUALIFY row_number() OVER (PARTITION BY symbol, interval, ts ORDER BY polled_at DESC) = 1
