-- Curated sales of the three feeds, stated in DuckDB over the landed tables.
-- Parses each feed, drops files holding a malformed record, keeps exact
-- 'Paid' and 'Delivered' records of each order date's newest delivery and
-- converts amounts to US dollars with whole-number arithmetic.
WITH
in_raw AS (
  SELECT file_name, file_row, file_modified,
    CASE WHEN order_id IN ('', 'null', 'NULL') THEN NULL ELSE order_id END AS order_id,
    CASE WHEN customer_name IN ('', 'null', 'NULL') THEN NULL ELSE customer_name END AS customer_name,
    CASE WHEN mobile_key IN ('', 'null', 'NULL') THEN NULL ELSE mobile_key END AS mobile_key,
    CASE WHEN order_quantity IN ('', 'null', 'NULL') THEN NULL ELSE order_quantity END AS order_quantity,
    CASE WHEN unit_price IN ('', 'null', 'NULL') THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN order_value IN ('', 'null', 'NULL') THEN NULL ELSE order_value END AS order_value,
    CASE WHEN promotion_code IN ('', 'null', 'NULL') THEN NULL ELSE promotion_code END AS promotion_code,
    CASE WHEN final_order_amount IN ('', 'null', 'NULL') THEN NULL ELSE final_order_amount END AS final_order_amount,
    CASE WHEN tax_amount IN ('', 'null', 'NULL') THEN NULL ELSE tax_amount END AS tax_amount,
    CASE WHEN order_dt IN ('', 'null', 'NULL') THEN NULL ELSE order_dt END AS order_dt,
    CASE WHEN payment_status IN ('', 'null', 'NULL') THEN NULL ELSE payment_status END AS payment_status,
    CASE WHEN shipping_status IN ('', 'null', 'NULL') THEN NULL ELSE shipping_status END AS shipping_status,
    CASE WHEN payment_method IN ('', 'null', 'NULL') THEN NULL ELSE payment_method END AS payment_method,
    CASE WHEN payment_provider IN ('', 'null', 'NULL') THEN NULL ELSE payment_provider END AS payment_provider,
    CASE WHEN mobile IN ('', 'null', 'NULL') THEN NULL ELSE mobile END AS contact_no,
    CASE WHEN shipping_address IN ('', 'null', 'NULL') THEN NULL ELSE shipping_address END AS shipping_address
  FROM (SELECT DISTINCT ON (file_name, file_row) * FROM in_order_feed)
),
in_typed AS (
  SELECT 'IN' AS country, file_name, file_row, file_modified,
    order_id,
    customer_name,
    mobile_key,
    CASE WHEN regexp_full_match(order_quantity, '[+-]?[0-9]+') THEN TRY_CAST(order_quantity AS BIGINT) END AS order_quantity,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+') THEN TRY_CAST(unit_price AS BIGINT) END AS unit_price,
    CASE WHEN regexp_full_match(order_value, '[+-]?[0-9]+') THEN TRY_CAST(order_value AS BIGINT) END AS order_value,
    promotion_code,
    CASE WHEN regexp_full_match(final_order_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(final_order_amount AS DECIMAL(10,2)) END AS final_order_amount,
    CASE WHEN regexp_full_match(tax_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tax_amount AS DECIMAL(10,2)) END AS tax_amount,
    CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_dt AS DATE) END AS order_dt,
    payment_status,
    shipping_status,
    payment_method,
    payment_provider,
    contact_no,
    shipping_address,
    (order_quantity IS NOT NULL AND CASE WHEN regexp_full_match(order_quantity, '[+-]?[0-9]+') THEN TRY_CAST(order_quantity AS BIGINT) END IS NULL)
    OR (unit_price IS NOT NULL AND CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+') THEN TRY_CAST(unit_price AS BIGINT) END IS NULL)
    OR (order_value IS NOT NULL AND CASE WHEN regexp_full_match(order_value, '[+-]?[0-9]+') THEN TRY_CAST(order_value AS BIGINT) END IS NULL)
    OR (final_order_amount IS NOT NULL AND CASE WHEN regexp_full_match(final_order_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(final_order_amount AS DECIMAL(10,2)) END IS NULL)
    OR (tax_amount IS NOT NULL AND CASE WHEN regexp_full_match(tax_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tax_amount AS DECIMAL(10,2)) END IS NULL)
    OR (order_dt IS NOT NULL AND CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_dt AS DATE) END IS NULL) AS bad
  FROM in_raw
),
us_typed AS (
  SELECT 'US' AS country, file_name, file_row, file_modified,
    order_id,
    customer_name,
    mobile_key,
    order_quantity,
    unit_price,
    order_value,
    promotion_code,
    TRY_CAST(final_order_amount AS DECIMAL(10,2)) AS final_order_amount,
    TRY_CAST(round(tax_amount, 0) AS DECIMAL(10,2)) AS tax_amount,
    order_dt,
    payment_status,
    shipping_status,
    payment_method,
    payment_provider,
    phone AS contact_no,
    shipping_address,
    (final_order_amount IS NOT NULL AND TRY_CAST(final_order_amount AS DECIMAL(10,2)) IS NULL)
    OR (tax_amount IS NOT NULL AND TRY_CAST(round(tax_amount, 0) AS DECIMAL(10,2)) IS NULL) AS bad
  FROM (SELECT DISTINCT ON (file_name, file_row) * FROM us_order_feed)
),
fr_raw AS (
  SELECT file_name, file_row, file_modified,
    coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object,
    CASE WHEN is_object THEN json_extract_string(record, '$."Order ID"') END AS order_id,
    CASE WHEN is_object THEN json_extract_string(record, '$."Customer Name"') END AS customer_name,
    CASE WHEN is_object THEN json_extract_string(record, '$."Mobile Model"') END AS mobile_key,
    CASE WHEN is_object THEN json_extract_string(record, '$."Quantity"') END AS order_quantity,
    CASE WHEN is_object THEN json_extract_string(record, '$."Price per Unit"') END AS unit_price,
    CASE WHEN is_object THEN json_extract_string(record, '$."Total Price"') END AS order_value,
    CASE WHEN is_object THEN json_extract_string(record, '$."Promotion Code"') END AS promotion_code,
    CASE WHEN is_object THEN json_extract_string(record, '$."Order Amount"') END AS final_order_amount,
    CASE WHEN is_object THEN json_extract_string(record, '$."Tax"') END AS tax_amount,
    CASE WHEN is_object THEN json_extract_string(record, '$."Order Date"') END AS order_dt,
    CASE WHEN is_object THEN json_extract_string(record, '$."Payment Status"') END AS payment_status,
    CASE WHEN is_object THEN json_extract_string(record, '$."Shipping Status"') END AS shipping_status,
    CASE WHEN is_object THEN json_extract_string(record, '$."Payment Method"') END AS payment_method,
    CASE WHEN is_object THEN json_extract_string(record, '$."Payment Provider"') END AS payment_provider,
    CASE WHEN is_object THEN json_extract_string(record, '$."Phone"') END AS contact_no,
    CASE WHEN is_object THEN json_extract_string(record, '$."Delivery Address"') END AS shipping_address
  FROM (SELECT DISTINCT ON (file_name, file_row) * FROM fr_order_feed)
),
fr_typed AS (
  SELECT 'FR' AS country, file_name, file_row, file_modified,
    order_id,
    customer_name,
    mobile_key,
    CASE WHEN regexp_full_match(order_quantity, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(order_quantity AS DECIMAL(38,0)) AS BIGINT) END AS order_quantity,
    CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(unit_price AS DECIMAL(38,0)) AS BIGINT) END AS unit_price,
    CASE WHEN regexp_full_match(order_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(order_value AS DECIMAL(38,0)) AS BIGINT) END AS order_value,
    promotion_code,
    CASE WHEN regexp_full_match(final_order_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(final_order_amount AS DECIMAL(10,2)) END AS final_order_amount,
    CASE WHEN regexp_full_match(tax_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(tax_amount AS DECIMAL(38,0)) AS DECIMAL(10,2)) END AS tax_amount,
    CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_dt AS DATE) END AS order_dt,
    payment_status,
    shipping_status,
    payment_method,
    payment_provider,
    contact_no,
    shipping_address,
    NOT is_object
    OR (order_quantity IS NOT NULL AND CASE WHEN regexp_full_match(order_quantity, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(order_quantity AS DECIMAL(38,0)) AS BIGINT) END IS NULL)
    OR (unit_price IS NOT NULL AND CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(unit_price AS DECIMAL(38,0)) AS BIGINT) END IS NULL)
    OR (order_value IS NOT NULL AND CASE WHEN regexp_full_match(order_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(order_value AS DECIMAL(38,0)) AS BIGINT) END IS NULL)
    OR (final_order_amount IS NOT NULL AND CASE WHEN regexp_full_match(final_order_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(final_order_amount AS DECIMAL(10,2)) END IS NULL)
    OR (tax_amount IS NOT NULL AND CASE WHEN regexp_full_match(tax_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(tax_amount AS DECIMAL(38,0)) AS DECIMAL(10,2)) END IS NULL)
    OR (order_dt IS NOT NULL AND CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_dt AS DATE) END IS NULL) AS bad
  FROM fr_raw
),
typed AS (
  SELECT * FROM in_typed UNION ALL SELECT * FROM us_typed UNION ALL SELECT * FROM fr_typed
),
well_formed AS (
  SELECT * FROM typed t
  WHERE NOT EXISTS (SELECT 1 FROM typed b WHERE b.bad AND b.country = t.country AND b.file_name = t.file_name)
),
fx_typed AS (
  SELECT file_name, file_row, file_modified,
    CASE WHEN regexp_full_match(exchange_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(exchange_date AS DATE) END AS exchange_date,
    TRY_CAST((CASE WHEN regexp_full_match(NULLIF(usd2usd, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(usd2usd, '') AS DECIMAL(38,0)) AS BIGINT) END) AS DECIMAL(10,7)) AS usd2usd,
    CASE WHEN regexp_full_match(NULLIF(usd2eu, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2eu, '') AS DECIMAL(10,7)) END AS usd2eu,
    CASE WHEN regexp_full_match(NULLIF(usd2can, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2can, '') AS DECIMAL(10,7)) END AS usd2can,
    CASE WHEN regexp_full_match(NULLIF(usd2uk, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2uk, '') AS DECIMAL(10,7)) END AS usd2uk,
    CASE WHEN regexp_full_match(NULLIF(usd2inr, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2inr, '') AS DECIMAL(10,7)) END AS usd2inr,
    CASE WHEN regexp_full_match(NULLIF(usd2jp, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2jp, '') AS DECIMAL(10,7)) END AS usd2jp,
    (exchange_date IS NOT NULL AND exchange_date <> '' AND CASE WHEN regexp_full_match(exchange_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(exchange_date AS DATE) END IS NULL)
    OR (NULLIF(usd2usd, '') IS NOT NULL AND TRY_CAST((CASE WHEN regexp_full_match(NULLIF(usd2usd, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(usd2usd, '') AS DECIMAL(38,0)) AS BIGINT) END) AS DECIMAL(10,7)) IS NULL)
    OR (NULLIF(usd2eu, '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(usd2eu, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2eu, '') AS DECIMAL(10,7)) END IS NULL)
    OR (NULLIF(usd2can, '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(usd2can, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2can, '') AS DECIMAL(10,7)) END IS NULL)
    OR (NULLIF(usd2uk, '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(usd2uk, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2uk, '') AS DECIMAL(10,7)) END IS NULL)
    OR (NULLIF(usd2inr, '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(usd2inr, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2inr, '') AS DECIMAL(10,7)) END IS NULL)
    OR (NULLIF(usd2jp, '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(usd2jp, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(usd2jp, '') AS DECIMAL(10,7)) END IS NULL) AS bad
  FROM (SELECT DISTINCT ON (file_name, file_row) * FROM fx_rates)
),
fx_bad_files AS (
  SELECT file_name FROM fx_typed WHERE bad
  UNION
  SELECT file_name FROM fx_typed WHERE exchange_date IS NOT NULL
  GROUP BY file_name, exchange_date HAVING count(*) > 1
),
daily_fx_rates AS (
  SELECT exchange_date,
    arg_max(usd2usd, (file_modified, file_name)) AS usd2usd,
    arg_max(usd2eu, (file_modified, file_name)) AS usd2eu,
    arg_max(usd2can, (file_modified, file_name)) AS usd2can,
    arg_max(usd2uk, (file_modified, file_name)) AS usd2uk,
    arg_max(usd2inr, (file_modified, file_name)) AS usd2inr,
    arg_max(usd2jp, (file_modified, file_name)) AS usd2jp
  FROM fx_typed
  WHERE exchange_date IS NOT NULL AND file_name NOT IN (SELECT file_name FROM fx_bad_files)
  GROUP BY exchange_date
),
paid AS (
  SELECT * FROM well_formed WHERE payment_status = 'Paid' AND shipping_status = 'Delivered'
),
newest AS (
  SELECT * FROM paid
  QUALIFY file_modified = max(file_modified) OVER (PARTITION BY country, order_dt)
),
rated AS (
  SELECT n.*,
    CAST(coalesce(CASE n.country WHEN 'IN' THEN r.usd2inr WHEN 'US' THEN r.usd2usd ELSE r.usd2eu END, 1) AS DECIMAL(15,7)) AS exchange_rate
  FROM newest n LEFT JOIN daily_fx_rates r ON r.exchange_date = n.order_dt
),
curated_sales AS (
  SELECT file_name, file_row, order_id, order_dt, customer_name, mobile_key, country,
    CASE country WHEN 'IN' THEN 'APAC' WHEN 'US' THEN 'NA' ELSE 'EU' END AS region,
    order_quantity,
    CASE country WHEN 'IN' THEN 'INR' WHEN 'US' THEN 'USD' ELSE 'EUR' END AS local_currency,
    unit_price AS local_unit_price, promotion_code,
    final_order_amount AS local_total_order_amt, tax_amount AS local_tax_amt, exchange_rate,
    CAST(sign(final_order_amount) * CAST((2 * CAST(abs(final_order_amount) * 100 AS HUGEINT) * 10000000000000 + CAST(exchange_rate * 10000000 AS HUGEINT))
      // (2 * CAST(exchange_rate * 10000000 AS HUGEINT)) AS DECIMAL(23,0)) * 0.00000001 AS DECIMAL(23,8)) AS us_total_order_amt,
    CAST(sign(tax_amount) * CAST((2 * CAST(abs(tax_amount) * 100 AS HUGEINT) * 10000000000000 + CAST(exchange_rate * 10000000 AS HUGEINT))
      // (2 * CAST(exchange_rate * 10000000 AS HUGEINT)) AS DECIMAL(23,0)) * 0.00000001 AS DECIMAL(23,8)) AS usd_tax_amt,
    payment_status, shipping_status, payment_method, payment_provider, contact_no, shipping_address
  FROM rated
)
