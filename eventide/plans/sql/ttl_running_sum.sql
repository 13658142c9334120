WITH m AS (SELECT DISTINCT seq, key, value, clock FROM measurements),
mv AS (SELECT * FROM m WHERE value IS NOT NULL),
marked AS (SELECT *, lag(clock) OVER (PARTITION BY key ORDER BY seq) AS prev FROM mv),
flagged AS (SELECT *, prev IS NULL OR epoch_us(clock) - epoch_us(prev) >= 5000000 AS restarted FROM marked),
runs AS (SELECT *, sum(CAST(restarted AS INTEGER)) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM flagged)
SELECT seq, key, value, CAST(sum(value) OVER (PARTITION BY key, run_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total, restarted FROM runs
