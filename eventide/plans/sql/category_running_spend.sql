WITH orders AS (SELECT seq, f[1] AS id, f[2] AS name, f[3] AS category,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS count,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS price
  FROM (SELECT seq, string_split(line, ' ') AS f FROM (SELECT DISTINCT seq, line FROM order_feed))),
valid_orders AS (SELECT seq, id, name, category, count * price AS amount FROM orders
  WHERE id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND count IS NOT NULL AND price IS NOT NULL)
SELECT seq, category, amount, sum(amount) OVER (PARTITION BY category ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM valid_orders
