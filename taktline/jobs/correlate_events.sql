SELECT f.* EXCLUDE (operator_code, order_id), coalesce(code_description, '') AS code_description,
       operator_code, order_id
FROM ${facts} f LEFT JOIN product_catalog USING (product_code)
