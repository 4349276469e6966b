-- Close of the latest bar with a close per symbol and UTC day.
SELECT symbol, CAST(ts AS DATE) AS date, arg_max(close, ts) AS close, max(ts) AS ts
FROM bars WHERE close IS NOT NULL
GROUP BY symbol, CAST(ts AS DATE)
