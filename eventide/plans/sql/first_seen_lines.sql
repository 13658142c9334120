SELECT line, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS occurrences FROM (SELECT DISTINCT seq, line FROM text_lines) GROUP BY line
