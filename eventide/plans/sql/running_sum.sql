WITH m AS (SELECT DISTINCT seq, key, value, clock FROM measurements),
mv AS (SELECT * FROM m WHERE value IS NOT NULL)
SELECT seq, key, value, CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM mv
