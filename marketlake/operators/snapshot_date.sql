-- Date encoded as YYMMDD in the first six-digit run of each workbook name.
WITH f AS (SELECT DISTINCT filename, regexp_extract(filename, '([0-9]{6})', 1) AS d FROM workbook_rows),
p AS (SELECT filename, d,
             CASE WHEN d = '' THEN NULL
                  ELSE try_cast(lpad(CAST(CASE WHEN CAST(substr(d, 1, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                                         + CAST(substr(d, 1, 2) AS INTEGER) AS VARCHAR), 4, '0')
                                || '-' || substr(d, 3, 2) || '-' || substr(d, 5, 2) AS DATE) END AS dt
      FROM f)
SELECT filename, dt AS date,
       CASE WHEN d = '' THEN 'no_date' WHEN dt IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM p
