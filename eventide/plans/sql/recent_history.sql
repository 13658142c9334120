WITH m AS (SELECT DISTINCT seq, key, value, clock FROM measurements),
mv AS (SELECT * FROM m WHERE value IS NOT NULL)
SELECT seq, key, value, list(value) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS history FROM mv
