WITH o AS (SELECT DISTINCT seq, line FROM order_feed), r AS (SELECT DISTINCT seq, line FROM rule_feed), t AS (SELECT DISTINCT seq, line FROM timed_lines),
oq AS (SELECT 'order_feed' AS source, seq, line, CASE WHEN len(f) < 5 THEN 'too_few_fields'
    WHEN NOT coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false) THEN 'bad_count'
    WHEN NOT coalesce(regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?'), false) THEN 'bad_price' END AS reason
  FROM (SELECT *, string_split(line, ' ') AS f FROM o)),
rq AS (SELECT 'rule_feed', seq, line, CASE WHEN len(f) < 2 THEN 'too_few_fields'
    WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+([.][0-9]+)?'), false) THEN 'bad_threshold' END
  FROM (SELECT *, string_split(line, ' ') AS f FROM r)),
tq AS (SELECT 'timed_lines', seq, line, CASE WHEN len(f) < 2 THEN 'too_few_fields'
    WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false) THEN 'bad_time'
    WHEN f[1] = '0' OR TRY_CAST(f[2] AS BIGINT) = 0 THEN 'sentinel' END
  FROM (SELECT *, string_split(line, ':') AS f FROM t))
SELECT * FROM (SELECT * FROM oq UNION ALL SELECT * FROM rq UNION ALL SELECT * FROM tq) WHERE reason IS NOT NULL
