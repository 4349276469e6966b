-- Factor jumps above 1% between consecutive non-NULL factors of a security.
WITH f AS (
  SELECT security_id, date, adj_factor AS f,
         lag(adj_factor) OVER (PARTITION BY security_id ORDER BY date) AS prev
  FROM adjusted_prices WHERE adj_factor IS NOT NULL)
SELECT security_id, date AS action_date,
       CASE WHEN f > prev THEN 'dividend_adjustment' ELSE 'split_adjustment' END AS action_type,
       CAST(round(CAST(f AS DECIMAL(38, 20)) / prev, 10) AS DECIMAL(18, 10)) AS factor,
       'Factor ' || CASE WHEN f > prev THEN 'increased' ELSE 'decreased' END
         || ' from ' || CAST(prev AS VARCHAR) || ' to ' || CAST(f AS VARCHAR)
         || ' (ratio ' || CAST(CAST(round(CAST(f AS DECIMAL(38, 20)) / prev, 6) AS DECIMAL(18, 6)) AS VARCHAR)
         || ')' AS description
FROM f
WHERE prev IS NOT NULL AND prev > 0 AND abs(f - prev) > 0.01 * prev
