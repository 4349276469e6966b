-- Active securities on the 20 calendar days ending at the latest date, holes kept.
WITH cal AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS day_idx
  FROM (SELECT DISTINCT date FROM adjusted_prices) AS d),
win AS (SELECT * FROM cal WHERE day_idx > (SELECT max(day_idx) FROM cal) - 20
                          AND (SELECT max(day_idx) FROM cal) >= 19)
SELECT s.security_id, w.date, w.day_idx, p.adj_close
FROM securities s CROSS JOIN win w
LEFT JOIN adjusted_prices p ON p.security_id = s.security_id AND p.date = w.date
WHERE s.is_active
