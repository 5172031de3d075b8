WITH feeds(feed) AS (VALUES ('country'), ('customer'), ('product'), ('sales_transactions')),
batches AS (SELECT DISTINCT batch_id FROM feed_files),
lines AS (
  SELECT file_id, 'country' AS feed, count(*) AS n FROM country_feed GROUP BY 1
  UNION ALL SELECT file_id, 'customer', count(*) FROM customer_feed GROUP BY 1
  UNION ALL SELECT file_id, 'product', count(*) FROM product_feed GROUP BY 1
  UNION ALL SELECT file_id, 'sales_transactions', count(*) FROM sales_feed GROUP BY 1),
per AS (
  SELECT f.batch_id, f.feed, count(*) AS n_files, sum(coalesce(l.n, 0)) AS n_lines
  FROM feed_files f LEFT JOIN lines l ON l.file_id = f.file_id AND l.feed = f.feed
  GROUP BY 1, 2)
SELECT b.batch_id, feeds.feed, CAST(coalesce(p.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(p.n_lines, 0) AS BIGINT) AS n_lines,
       coalesce(p.n_files, 0) = 1 AND coalesce(p.n_lines, 0) >= 1 AS ok
FROM batches b CROSS JOIN feeds
LEFT JOIN per p ON p.batch_id = b.batch_id AND p.feed = feeds.feed
