SELECT DISTINCT process_date, operator_code FROM ${cycles} WHERE operator_code IS NOT NULL
