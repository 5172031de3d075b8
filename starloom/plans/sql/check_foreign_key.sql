WITH sales AS (
  SELECT s.file_id, s.line_no, f.batch_id,
         CASE WHEN length(s.customer_id) > 10 AND length(rtrim(s.customer_id, ' ')) <= 10 THEN substr(s.customer_id, 1, 10) ELSE s.customer_id END AS customer_id,
         CASE WHEN length(s.product_id) > 10 AND length(rtrim(s.product_id, ' ')) <= 10 THEN substr(s.product_id, 1, 10) ELSE s.product_id END AS product_id
  FROM sales_feed s JOIN feed_files f ON s.file_id = f.file_id),
cust AS (
  SELECT DISTINCT f.batch_id, CASE WHEN length(c.customer_id) > 10 AND length(rtrim(c.customer_id, ' ')) <= 10 THEN substr(c.customer_id, 1, 10) ELSE c.customer_id END AS id
  FROM customer_feed c JOIN feed_files f ON c.file_id = f.file_id),
prod AS (
  SELECT DISTINCT f.batch_id, CASE WHEN length(p.product_id) > 10 AND length(rtrim(p.product_id, ' ')) <= 10 THEN substr(p.product_id, 1, 10) ELSE p.product_id END AS id
  FROM product_feed p JOIN feed_files f ON p.file_id = f.file_id)
SELECT file_id, line_no, 'customer_id' AS column_name, customer_id AS missing_id FROM sales s
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cust c WHERE c.batch_id = s.batch_id AND c.id = s.customer_id)
UNION ALL
SELECT file_id, line_no, 'product_id', product_id FROM sales s
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM prod p WHERE p.batch_id = s.batch_id AND p.id = s.product_id)
