SELECT DISTINCT process_date, product_code FROM ${cycles} WHERE product_code IS NOT NULL
