WITH m AS (SELECT DISTINCT seq, key, value, clock FROM measurements),
mv AS (SELECT * FROM m WHERE value IS NOT NULL),
numbered AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) + 1) // 2 AS window_no FROM mv),
pairs AS (SELECT key, window_no, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(value) AS BIGINT) AS s, count(*) AS n FROM numbered GROUP BY ALL)
SELECT key, window_no, first_seq, last_seq, CASE WHEN s >= 0 THEN s // 2 ELSE -((-s) // 2) END AS average FROM pairs WHERE n = 2
