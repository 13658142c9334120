WITH rules AS (SELECT seq, f[1] AS category,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END AS threshold
  FROM (SELECT seq, string_split(line, ' ') AS f FROM (SELECT DISTINCT seq, line FROM rule_feed))),
valid_rules AS (SELECT seq, category, threshold FROM rules WHERE category IS NOT NULL AND threshold IS NOT NULL)
SELECT seq, category, threshold, category IS NOT NULL AND threshold IS NOT NULL AS valid FROM rules
