SELECT row_number() OVER (ORDER BY id) AS shipper_key, id AS shipper_id, name AS company_name,
       detail AS phone
FROM code_lists WHERE list_name = 'shipper'
