-- Both stored rounding rules for every feed row with a close.
SELECT symbol, date, polled_at,
       CAST(round_even(close, 6) AS DECIMAL(18, 6)) AS close_adjusted,
       CAST(round(close, 6) AS DECIMAL(18, 6)) AS close_column,
       CASE WHEN adj_close IS NULL OR (adj_close::VARCHAR ILIKE '%nan%') OR close = 0 THEN NULL
            ELSE CAST(round_even(adj_close / close, 10) AS DECIMAL(18, 10)) END AS factor,
       CASE WHEN volume IS NULL OR (volume::VARCHAR ILIKE '%nan%') THEN NULL ELSE CAST(trunc(volume) AS BIGINT) END AS volume
FROM daily_bars WHERE close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%')
