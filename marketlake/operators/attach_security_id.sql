-- Feed rows of known provider symbols with their security id.
SELECT s.security_id, b.symbol, b.date, b.polled_at, b.close
FROM daily_bars b JOIN securities s ON s.yf_ticker = b.symbol
