SELECT 'country' AS feed, file_id, line_no, 'country_code' AS column_name FROM country_feed WHERE country_code IS NULL
UNION ALL
SELECT 'country' AS feed, file_id, line_no, 'country_name' AS column_name FROM country_feed WHERE country_name IS NULL
UNION ALL
SELECT 'customer' AS feed, file_id, line_no, 'customer_id' AS column_name FROM customer_feed WHERE customer_id IS NULL
UNION ALL
SELECT 'customer' AS feed, file_id, line_no, 'customer_name' AS column_name FROM customer_feed WHERE customer_name IS NULL
UNION ALL
SELECT 'product' AS feed, file_id, line_no, 'product_id' AS column_name FROM product_feed WHERE product_id IS NULL
UNION ALL
SELECT 'product' AS feed, file_id, line_no, 'product_name' AS column_name FROM product_feed WHERE product_name IS NULL
UNION ALL
SELECT 'sales_transactions' AS feed, file_id, line_no, 'transaction_id' AS column_name FROM sales_feed WHERE transaction_id IS NULL
UNION ALL
SELECT 'sales_transactions' AS feed, file_id, line_no, 'transaction_date' AS column_name FROM sales_feed WHERE transaction_date IS NULL
UNION ALL
SELECT 'sales_transactions' AS feed, file_id, line_no, 'customer_id' AS column_name FROM sales_feed WHERE customer_id IS NULL
UNION ALL
SELECT 'sales_transactions' AS feed, file_id, line_no, 'product_id' AS column_name FROM sales_feed WHERE product_id IS NULL
UNION ALL
SELECT 'sales_transactions' AS feed, file_id, line_no, 'quantity' AS column_name FROM sales_feed WHERE quantity IS NULL
UNION ALL
SELECT 'sales_transactions' AS feed, file_id, line_no, 'unit_price' AS column_name FROM sales_feed WHERE unit_price IS NULL
UNION ALL
SELECT 'sales_transactions' AS feed, file_id, line_no, 'total_amount' AS column_name FROM sales_feed WHERE total_amount IS NULL
