WITH clean AS (SELECT key, ts_ms FROM (
    SELECT f[1] AS key, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_ms
    FROM (SELECT string_split(line, ':') AS f FROM (SELECT DISTINCT seq, line FROM timed_lines)))
  WHERE key <> '0' AND ts_ms <> 0),
minutes AS (SELECT key, ts_ms AS start_ms,
    count(*) OVER (PARTITION BY key ORDER BY ts_ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS readings FROM clean)
SELECT DISTINCT ON (key) key, start_ms, readings FROM minutes ORDER BY key, readings DESC, start_ms
