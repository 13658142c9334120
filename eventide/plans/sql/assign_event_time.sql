WITH parsed AS (SELECT seq, line, len(f) >= 2 AND ts IS NOT NULL AS valid,
    CASE WHEN len(f) >= 2 AND ts IS NOT NULL THEN f[1] ELSE '0' END AS key,
    CASE WHEN len(f) >= 2 AND ts IS NOT NULL THEN ts ELSE 0 END AS ts_ms
  FROM (SELECT seq, line, f, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts
        FROM (SELECT seq, line, string_split(line, ':') AS f FROM (SELECT DISTINCT seq, line FROM timed_lines)))),
clean AS (SELECT seq, key, ts_ms FROM parsed WHERE key <> '0' AND ts_ms <> 0),
audited AS (SELECT seq, key, ts_ms, prev_max,
    greatest(coalesce(prev_max, 0), 0) - 10000 AS watermark_ms,
    ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS wend
  FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM clean)),
statused AS (SELECT *, CASE WHEN wend - 1 <= watermark_ms THEN 'dropped' WHEN ts_ms <= watermark_ms THEN 'behind' ELSE 'on_time' END AS status,
    CASE WHEN prev_max IS NULL THEN 0 ELSE greatest(prev_max - ts_ms, 0) END AS lateness_ms FROM audited)
SELECT seq, key, ts_ms, epoch_ms(ts_ms) AS event_time,
  greatest(max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 10000 AS watermark_ms
FROM clean
