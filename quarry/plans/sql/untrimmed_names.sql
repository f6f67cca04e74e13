-- Raw names with leading or trailing spaces.
SELECT cst_id, cst_key, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info WHERE cst_firstname <> trim(cst_firstname, ' ')
UNION ALL
SELECT cst_id, cst_key, 'cst_lastname', cst_lastname FROM crm_cust_info WHERE cst_lastname <> trim(cst_lastname, ' ')
