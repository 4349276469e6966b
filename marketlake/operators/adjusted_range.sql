-- Non-NULL adjusted closes between 2025-10-01 and 2025-11-21 inclusive.
SELECT security_id, date, adj_close FROM adjusted_prices
WHERE date BETWEEN DATE '2025-10-01' AND DATE '2025-11-21' AND adj_close IS NOT NULL
