SELECT seq, line, row_number() OVER (PARTITION BY line ORDER BY seq) - 1 AS prior FROM (SELECT DISTINCT seq, line FROM text_lines)
