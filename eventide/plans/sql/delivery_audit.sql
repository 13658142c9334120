SELECT 'order_feed' AS "table", sum(n) AS row_count, count(*) AS deliveries, sum(n) - count(*) AS copies, max(n) AS max_copies FROM (SELECT seq, count(*) AS n FROM order_feed GROUP BY seq)
UNION ALL
SELECT 'rule_feed' AS "table", sum(n) AS row_count, count(*) AS deliveries, sum(n) - count(*) AS copies, max(n) AS max_copies FROM (SELECT seq, count(*) AS n FROM rule_feed GROUP BY seq)
UNION ALL
SELECT 'text_lines' AS "table", sum(n) AS row_count, count(*) AS deliveries, sum(n) - count(*) AS copies, max(n) AS max_copies FROM (SELECT seq, count(*) AS n FROM text_lines GROUP BY seq)
UNION ALL
SELECT 'pattern_feed' AS "table", sum(n) AS row_count, count(*) AS deliveries, sum(n) - count(*) AS copies, max(n) AS max_copies FROM (SELECT seq, count(*) AS n FROM pattern_feed GROUP BY seq)
UNION ALL
SELECT 'timed_lines' AS "table", sum(n) AS row_count, count(*) AS deliveries, sum(n) - count(*) AS copies, max(n) AS max_copies FROM (SELECT seq, count(*) AS n FROM timed_lines GROUP BY seq)
UNION ALL
SELECT 'measurements' AS "table", sum(n) AS row_count, count(*) AS deliveries, sum(n) - count(*) AS copies, max(n) AS max_copies FROM (SELECT seq, count(*) AS n FROM measurements GROUP BY seq)
UNION ALL
SELECT 'message_log', sum(n), count(*), sum(n) - count(*), max(n) FROM (SELECT topic, "partition", "offset", count(*) AS n FROM message_log GROUP BY ALL)
