-- Five newest adjusted rows by date, then provider symbol in byte order.
SELECT CAST(row_number() OVER (ORDER BY p.date DESC, s.yf_ticker COLLATE "C") AS INTEGER) AS rank,
       p.date, s.yf_ticker, p.adj_close, p.adj_factor, p.volume
FROM adjusted_prices p JOIN securities s USING (security_id)
ORDER BY p.date DESC, s.yf_ticker COLLATE "C" LIMIT 5
