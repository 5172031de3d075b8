SELECT 'country' AS feed, file_id, CAST((CASE WHEN length(country_code) > 10 AND length(rtrim(country_code, ' ')) <= 10 THEN substr(country_code, 1, 10) ELSE country_code END) AS VARCHAR) AS key_value, count(*) AS n_lines
FROM country_feed GROUP BY 1, 2, 3 HAVING count(*) >= 2 OR key_value IS NULL
UNION ALL
SELECT 'customer' AS feed, file_id, CAST((CASE WHEN length(customer_id) > 10 AND length(rtrim(customer_id, ' ')) <= 10 THEN substr(customer_id, 1, 10) ELSE customer_id END) AS VARCHAR) AS key_value, count(*) AS n_lines
FROM customer_feed GROUP BY 1, 2, 3 HAVING count(*) >= 2 OR key_value IS NULL
UNION ALL
SELECT 'product' AS feed, file_id, CAST((CASE WHEN length(product_id) > 10 AND length(rtrim(product_id, ' ')) <= 10 THEN substr(product_id, 1, 10) ELSE product_id END) AS VARCHAR) AS key_value, count(*) AS n_lines
FROM product_feed GROUP BY 1, 2, 3 HAVING count(*) >= 2 OR key_value IS NULL
UNION ALL
SELECT 'sales_transactions' AS feed, file_id, CAST((transaction_id) AS VARCHAR) AS key_value, count(*) AS n_lines
FROM sales_feed GROUP BY 1, 2, 3 HAVING count(*) >= 2 OR key_value IS NULL
