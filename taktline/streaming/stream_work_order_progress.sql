SELECT work_order, product_code, coalesce(code_description, '') AS code_description,
       count(*) AS units, min(code_timestamp) AS first_scan, max(code_timestamp) AS last_scan
FROM ${asof_first_scan} LEFT JOIN product_catalog USING (product_code)
WHERE work_order IS NOT NULL AND product_code IS NOT NULL
GROUP BY ALL
