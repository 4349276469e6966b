-- Versions of each daily close and adjusted close with the time each was valid.
WITH r AS (
  SELECT DISTINCT symbol, date, polled_at, CASE WHEN close::VARCHAR NOT ILIKE '%nan%' THEN close END AS close,
         CASE WHEN adj_close::VARCHAR NOT ILIKE '%nan%' THEN adj_close END AS adj_close
  FROM daily_bars),
c AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR close IS DISTINCT FROM lag(close) OVER w
                   OR adj_close IS DISTINCT FROM lag(adj_close) OVER w THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY symbol, date ORDER BY polled_at)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY symbol, date ORDER BY polled_at) AS version FROM c),
g AS (SELECT symbol, date, version, min(polled_at) AS valid_from, any_value(close) AS close,
             any_value(adj_close) AS adj_close, count(*) AS polls FROM v GROUP BY symbol, date, version)
SELECT symbol, date, CAST(version AS INTEGER), valid_from,
       lead(valid_from) OVER (PARTITION BY symbol, date ORDER BY version) AS valid_to, close, adj_close, polls
FROM g
