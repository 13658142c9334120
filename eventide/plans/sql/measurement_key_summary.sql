WITH m AS (SELECT DISTINCT seq, key, value, clock FROM measurements),
mv AS (SELECT * FROM m WHERE value IS NOT NULL)
SELECT key, count(*) AS deliveries, count(*) FILTER (value IS NULL) AS nulls, CAST(sum(value) AS BIGINT) AS total,
  min(value) AS min_value, max(value) AS max_value, min(seq) AS first_seq, max(seq) AS last_seq,
  (count(*) - count(*) FILTER (value IS NULL)) // 2 AS complete_pairs FROM m GROUP BY key
