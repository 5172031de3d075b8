WITH country_c AS (
  SELECT 'country' AS feed, file_id, line_no, n_fields,
         CASE WHEN country_code IS NULL THEN '23502' WHEN length(country_code) > 10 AND length(rtrim(country_code, ' ')) > 10 THEN '22001' END AS e_country_code,
         CASE WHEN country_name IS NULL THEN '23502' WHEN length(country_name) > 100 AND length(rtrim(country_name, ' ')) > 100 THEN '22001' END AS e_country_name,
         CASE WHEN region IS NULL THEN NULL WHEN length(region) > 100 AND length(rtrim(region, ' ')) > 100 THEN '22001' END AS e_region,
         CASE WHEN length(country_code) > 10 AND length(rtrim(country_code, ' ')) <= 10 THEN substr(country_code, 1, 10) ELSE country_code END AS v_country_code,
         CASE WHEN length(country_name) > 100 AND length(rtrim(country_name, ' ')) <= 100 THEN substr(country_name, 1, 100) ELSE country_name END AS v_country_name,
         CASE WHEN length(region) > 100 AND length(rtrim(region, ' ')) <= 100 THEN substr(region, 1, 100) ELSE region END AS v_region
  FROM country_feed),
country_e AS (
  SELECT *,
         CASE WHEN n_fields <> 3 THEN '22P04' ELSE coalesce(e_country_code, e_country_name, e_region) END AS error_code,
         CASE WHEN n_fields <> 3 THEN NULL WHEN e_country_code IS NOT NULL THEN 'country_code' WHEN e_country_name IS NOT NULL THEN 'country_name' WHEN e_region IS NOT NULL THEN 'region' END AS error_column
  FROM country_c),
customer_c AS (
  SELECT 'customer' AS feed, file_id, line_no, n_fields,
         CASE WHEN customer_id IS NULL THEN '23502' WHEN length(customer_id) > 10 AND length(rtrim(customer_id, ' ')) > 10 THEN '22001' END AS e_customer_id,
         CASE WHEN customer_name IS NULL THEN '23502' WHEN length(customer_name) > 100 AND length(rtrim(customer_name, ' ')) > 100 THEN '22001' END AS e_customer_name,
         CASE WHEN country_code IS NULL THEN NULL WHEN length(country_code) > 5 AND length(rtrim(country_code, ' ')) > 5 THEN '22001' END AS e_country_code,
         CASE WHEN customer_type IS NULL THEN NULL WHEN length(customer_type) > 50 AND length(rtrim(customer_type, ' ')) > 50 THEN '22001' END AS e_customer_type,
         CASE WHEN length(customer_id) > 10 AND length(rtrim(customer_id, ' ')) <= 10 THEN substr(customer_id, 1, 10) ELSE customer_id END AS v_customer_id,
         CASE WHEN length(customer_name) > 100 AND length(rtrim(customer_name, ' ')) <= 100 THEN substr(customer_name, 1, 100) ELSE customer_name END AS v_customer_name,
         CASE WHEN length(country_code) > 5 AND length(rtrim(country_code, ' ')) <= 5 THEN substr(country_code, 1, 5) ELSE country_code END AS v_country_code,
         CASE WHEN length(customer_type) > 50 AND length(rtrim(customer_type, ' ')) <= 50 THEN substr(customer_type, 1, 50) ELSE customer_type END AS v_customer_type
  FROM customer_feed),
customer_e AS (
  SELECT *,
         CASE WHEN n_fields <> 4 THEN '22P04' ELSE coalesce(e_customer_id, e_customer_name, e_country_code, e_customer_type) END AS error_code,
         CASE WHEN n_fields <> 4 THEN NULL WHEN e_customer_id IS NOT NULL THEN 'customer_id' WHEN e_customer_name IS NOT NULL THEN 'customer_name' WHEN e_country_code IS NOT NULL THEN 'country_code' WHEN e_customer_type IS NOT NULL THEN 'customer_type' END AS error_column
  FROM customer_c),
product_c AS (
  SELECT 'product' AS feed, file_id, line_no, n_fields,
         CASE WHEN product_id IS NULL THEN '23502' WHEN length(product_id) > 10 AND length(rtrim(product_id, ' ')) > 10 THEN '22001' END AS e_product_id,
         CASE WHEN product_name IS NULL THEN '23502' WHEN length(product_name) > 100 AND length(rtrim(product_name, ' ')) > 100 THEN '22001' END AS e_product_name,
         CASE WHEN category IS NULL THEN NULL WHEN length(category) > 50 AND length(rtrim(category, ' ')) > 50 THEN '22001' END AS e_category,
         CASE WHEN standard_price IS NULL THEN NULL WHEN NOT regexp_full_match(standard_price, '[+-]?[0-9]+([.][0-9]+)?') THEN '22P02' WHEN try_cast(standard_price AS DECIMAL(10,2)) IS NULL THEN '22003' END AS e_standard_price,
         CASE WHEN length(product_id) > 10 AND length(rtrim(product_id, ' ')) <= 10 THEN substr(product_id, 1, 10) ELSE product_id END AS v_product_id,
         CASE WHEN length(product_name) > 100 AND length(rtrim(product_name, ' ')) <= 100 THEN substr(product_name, 1, 100) ELSE product_name END AS v_product_name,
         CASE WHEN length(category) > 50 AND length(rtrim(category, ' ')) <= 50 THEN substr(category, 1, 50) ELSE category END AS v_category,
         try_cast(standard_price AS DECIMAL(10,2)) AS v_standard_price
  FROM product_feed),
product_e AS (
  SELECT *,
         CASE WHEN n_fields <> 4 THEN '22P04' ELSE coalesce(e_product_id, e_product_name, e_category, e_standard_price) END AS error_code,
         CASE WHEN n_fields <> 4 THEN NULL WHEN e_product_id IS NOT NULL THEN 'product_id' WHEN e_product_name IS NOT NULL THEN 'product_name' WHEN e_category IS NOT NULL THEN 'category' WHEN e_standard_price IS NOT NULL THEN 'standard_price' END AS error_column
  FROM product_c),
sales_c AS (
  SELECT 'sales_transactions' AS feed, file_id, line_no, n_fields,
         CASE WHEN transaction_id IS NULL THEN '23502' WHEN NOT regexp_full_match(transaction_id, '[+-]?[0-9]+') THEN '22P02' WHEN try_cast(transaction_id AS INTEGER) IS NULL THEN '22003' END AS e_transaction_id,
         CASE WHEN transaction_date IS NULL THEN '23502' WHEN NOT regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN '22007' WHEN try_cast(transaction_date AS DATE) IS NULL OR transaction_date LIKE '0000%' THEN '22008' END AS e_transaction_date,
         CASE WHEN customer_id IS NULL THEN '23502' WHEN length(customer_id) > 10 AND length(rtrim(customer_id, ' ')) > 10 THEN '22001' END AS e_customer_id,
         CASE WHEN product_id IS NULL THEN '23502' WHEN length(product_id) > 10 AND length(rtrim(product_id, ' ')) > 10 THEN '22001' END AS e_product_id,
         CASE WHEN quantity IS NULL THEN '23502' WHEN NOT regexp_full_match(quantity, '[+-]?[0-9]+') THEN '22P02' WHEN try_cast(quantity AS INTEGER) IS NULL THEN '22003' END AS e_quantity,
         CASE WHEN unit_price IS NULL THEN '23502' WHEN NOT regexp_full_match(unit_price, '[+-]?[0-9]+([.][0-9]+)?') THEN '22P02' WHEN try_cast(unit_price AS DECIMAL(10,2)) IS NULL THEN '22003' END AS e_unit_price,
         CASE WHEN total_amount IS NULL THEN '23502' WHEN NOT regexp_full_match(total_amount, '[+-]?[0-9]+([.][0-9]+)?') THEN '22P02' WHEN try_cast(total_amount AS DECIMAL(10,2)) IS NULL THEN '22003' END AS e_total_amount,
         CASE WHEN payment_mode IS NULL THEN NULL WHEN length(payment_mode) > 20 AND length(rtrim(payment_mode, ' ')) > 20 THEN '22001' END AS e_payment_mode,
         try_cast(transaction_id AS INTEGER) AS v_transaction_id,
         try_cast(transaction_date AS DATE) AS v_transaction_date,
         CASE WHEN length(customer_id) > 10 AND length(rtrim(customer_id, ' ')) <= 10 THEN substr(customer_id, 1, 10) ELSE customer_id END AS v_customer_id,
         CASE WHEN length(product_id) > 10 AND length(rtrim(product_id, ' ')) <= 10 THEN substr(product_id, 1, 10) ELSE product_id END AS v_product_id,
         try_cast(quantity AS INTEGER) AS v_quantity,
         try_cast(unit_price AS DECIMAL(10,2)) AS v_unit_price,
         try_cast(total_amount AS DECIMAL(10,2)) AS v_total_amount,
         CASE WHEN length(payment_mode) > 20 AND length(rtrim(payment_mode, ' ')) <= 20 THEN substr(payment_mode, 1, 20) ELSE payment_mode END AS v_payment_mode
  FROM sales_feed),
sales_e AS (
  SELECT *,
         CASE WHEN n_fields <> 8 THEN '22P04' ELSE coalesce(e_transaction_id, e_transaction_date, e_customer_id, e_product_id, e_quantity, e_unit_price, e_total_amount, e_payment_mode) END AS error_code,
         CASE WHEN n_fields <> 8 THEN NULL WHEN e_transaction_id IS NOT NULL THEN 'transaction_id' WHEN e_transaction_date IS NOT NULL THEN 'transaction_date' WHEN e_customer_id IS NOT NULL THEN 'customer_id' WHEN e_product_id IS NOT NULL THEN 'product_id' WHEN e_quantity IS NOT NULL THEN 'quantity' WHEN e_unit_price IS NOT NULL THEN 'unit_price' WHEN e_total_amount IS NOT NULL THEN 'total_amount' WHEN e_payment_mode IS NOT NULL THEN 'payment_mode' END AS error_column
  FROM sales_c)
SELECT feed, file_id, line_no, error_code, error_column FROM country_e
UNION ALL
SELECT feed, file_id, line_no, error_code, error_column FROM customer_e
UNION ALL
SELECT feed, file_id, line_no, error_code, error_column FROM product_e
UNION ALL
SELECT feed, file_id, line_no, error_code, error_column FROM sales_e
