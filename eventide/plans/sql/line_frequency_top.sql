SELECT CAST(rank AS INTEGER) AS rank, line, occurrences FROM (
  SELECT line, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, line) AS rank
  FROM (SELECT DISTINCT seq, line FROM text_lines) GROUP BY line) WHERE rank <= 20
