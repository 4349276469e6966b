-- For each active security the ten others whose daily returns correlate best over the 252 latest trading days.
WITH cal AS (SELECT date, row_number() OVER (ORDER BY date) AS i
             FROM (SELECT DISTINCT date FROM adjusted_prices ORDER BY date DESC LIMIT 252) AS d),
p AS (SELECT DISTINCT security_id, i, CAST(adj_close AS DOUBLE) AS c FROM adjusted_prices JOIN cal USING (date)
      JOIN securities s USING (security_id) WHERE adj_close > 0 AND s.is_active),
r AS (SELECT a.security_id, a.i, a.c / b.c - 1 AS r FROM p a JOIN p b ON a.security_id = b.security_id AND b.i = a.i - 1),
c AS (SELECT a.security_id, b.security_id AS other_id, corr(a.r, b.r) AS correlation, count(*) AS days
      FROM r a JOIN r b ON a.i = b.i AND a.security_id <> b.security_id
      GROUP BY ALL HAVING count(*) >= 126 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT CAST(security_id AS BIGINT),
       row_number() OVER (PARTITION BY security_id ORDER BY round(correlation, 9) DESC, other_id) AS rank,
       CAST(other_id AS BIGINT), correlation, days
FROM c QUALIFY rank <= 10
