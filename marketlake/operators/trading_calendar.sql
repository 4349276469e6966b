-- Distinct stored dates numbered from zero.
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS day_idx
FROM (SELECT DISTINCT date FROM adjusted_prices) AS d
