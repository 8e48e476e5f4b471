WITH edits AS (
    SELECT * FROM catalog_updates
    WHERE product_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_code ORDER BY updated_at DESC, update_id DESC
    ) = 1
)
SELECT product_code,
       if(update_id IS NULL, c.code_description, e.code_description) AS code_description,
       CASE WHEN c.product_code IS NULL THEN 'inserted'
            WHEN update_id IS NULL THEN 'unchanged'
            WHEN e.code_description IS DISTINCT FROM c.code_description THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM product_catalog c FULL JOIN edits e USING (product_code)
