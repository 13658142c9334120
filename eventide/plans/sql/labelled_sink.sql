WITH lines AS (SELECT DISTINCT seq, line FROM text_lines),
pats AS (SELECT DISTINCT seq, rule FROM pattern_feed),
routed AS (SELECT l.seq, l.line, p.rule, p.seq AS rule_seq,
    CASE WHEN p.rule IS NOT NULL AND contains(l.line, p.rule) THEN 'matched' ELSE 'rejected' END AS route
  FROM lines l ASOF LEFT JOIN pats p ON l.seq > p.seq)
SELECT route AS label, seq, CASE WHEN route = 'matched' THEN rule || chr(9) || line ELSE line END AS output FROM routed
