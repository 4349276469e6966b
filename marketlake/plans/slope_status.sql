-- Per lookback: whether the calendar is long enough for a latest-date run.
WITH c AS (SELECT count(DISTINCT date) AS n, max(date) AS last FROM adjusted_prices)
SELECT CAST(lb AS INTEGER) AS lookback, CASE WHEN c.n >= lb THEN 'success' ELSE 'skipped' END AS status,
       c.n AS calendar_days, c.last AS target_date
FROM (SELECT unnest([10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 150, 200]) AS lb) l CROSS JOIN c
