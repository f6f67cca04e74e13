-- Raw product versions with a missing or negative cost.
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
