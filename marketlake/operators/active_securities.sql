-- Active securities in id order; an empty column name falls back to the slope style.
SELECT security_id, CAST(row_number() OVER (ORDER BY security_id) AS INTEGER) AS ordinal, yf_ticker,
       CASE WHEN column_name IS NULL OR column_name = '' THEN
         CASE WHEN yf_ticker = '^GSPC' THEN 'sp500' WHEN yf_ticker = '^NDX' THEN 'nasdaq100'
              WHEN yf_ticker = '^DJI' THEN 'dow'
              WHEN regexp_matches(translate(lower(yf_ticker), '- .^', '___'), '^[0-9]')
                THEN 't_' || translate(lower(yf_ticker), '- .^', '___')
              ELSE translate(lower(yf_ticker), '- .^', '___') END
       ELSE column_name END AS column_name
FROM securities WHERE is_active
