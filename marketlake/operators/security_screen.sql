-- Each active security's last raw close, newest 50 and 200-day trends and newest workbook fundamentals.
WITH u0 AS (
  SELECT line_no, regexp_replace(yf_ticker, '^\s+|\s+$', '', 'g') AS yf_ticker,
         regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS alias FROM universe),
u1 AS (
  SELECT *, CASE WHEN alias = '^GSPC' THEN 'sp500' WHEN alias = '^NDX' THEN 'nasdaq100'
                 WHEN alias = '^DJI' THEN 'dow'
                 WHEN regexp_matches(translate(lower(alias), '- ^', '__'), '^[0-9]')
                   THEN 't_' || translate(lower(alias), '- ^', '__')
                 ELSE translate(lower(alias), '- ^', '__') END AS column_name
  FROM u0 WHERE yf_ticker <> '' AND alias <> ''),
u2 AS (SELECT * FROM u1 QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY line_no) = 1),
u AS (SELECT yf_ticker, arg_min(alias, line_no) AS ticker FROM u2 GROUP BY yf_ticker),
cal AS (SELECT date, row_number() OVER (ORDER BY date DESC) - 1 AS ago FROM (SELECT DISTINCT date FROM adjusted_prices) AS d),
t AS (SELECT security_id,
             regr_slope(CAST(adj_close AS DOUBLE), -CAST(ago AS DOUBLE)) FILTER (WHERE ago < 50) AS slope_50,
             count(adj_close) FILTER (WHERE ago < 50) AS n_50,
             regr_slope(CAST(adj_close AS DOUBLE), -CAST(ago AS DOUBLE)) AS slope_200, count(adj_close) AS n_200
      FROM adjusted_prices JOIN cal USING (date) WHERE ago < 200 GROUP BY security_id),
n AS (SELECT count(*) AS days FROM cal),
c AS (SELECT security_id, max(date) AS close_date, arg_max(raw_close, date) AS raw_close
      FROM adjusted_prices WHERE raw_close IS NOT NULL GROUP BY security_id),
w AS (SELECT *, regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS tick, regexp_extract(filename, '([0-9]{6})', 1) AS d
      FROM workbook_rows WHERE regexp_full_match(filename, 'Muestra_[0-9]{6}\.xlsx')),
v AS (SELECT *, try_cast(CAST(CASE WHEN CAST(substr(d, 1, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                              + CAST(substr(d, 1, 2) AS INTEGER) AS VARCHAR)
                         || '-' || substr(d, 3, 2) || '-' || substr(d, 5, 2) AS DATE) AS date FROM w WHERE tick <> ''),
f AS (SELECT tick, gics_sector,
             CASE WHEN in_sp500.number IS NOT NULL THEN NOT (in_sp500.number::VARCHAR ILIKE '%nan%') AND in_sp500.number <> 0
                  WHEN in_sp500.text IS NOT NULL THEN length(in_sp500.text) > 0 ELSE false END AS in_sp500,
             [CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN try_cast(CAST(x AS DOUBLE) AS DECIMAL(38, 10)) END
              FOR x IN [regexp_replace(y, '^\s+|\s+$', '', 'g') FOR y IN [market_cap, pe, best_target]]] AS numbers
      FROM v WHERE date = (SELECT max(date) FROM v)
      QUALIFY row_number() OVER (PARTITION BY tick ORDER BY row_no DESC) = 1)
SELECT CAST(s.security_id AS BIGINT), s.yf_ticker, c.close_date, c.raw_close,
       CASE WHEN days >= 50 AND n_50 >= 2 THEN slope_50 END, CASE WHEN days >= 200 AND n_200 >= 2 THEN slope_200 END,
       f.gics_sector, f.in_sp500, f.numbers[1], f.numbers[2], f.numbers[3],
       CASE WHEN c.raw_close <> 0 THEN CAST(f.numbers[3] AS DOUBLE) / CAST(c.raw_close AS DOUBLE) - 1 END
FROM securities s CROSS JOIN n LEFT JOIN c USING (security_id) LEFT JOIN t USING (security_id)
LEFT JOIN u ON u.yf_ticker = s.yf_ticker LEFT JOIN f ON f.tick = u.ticker
WHERE s.is_active
