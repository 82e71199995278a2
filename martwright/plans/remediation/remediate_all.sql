WITH filled_shipping AS ${fill_shipping}
SELECT 'history' AS category, 'dim_customer' AS entity, customer_id || '#' || version AS row_key,
       'valid_to' AS column_name, old_valid_to::TEXT AS old_value, valid_to::TEXT AS new_value
FROM ${repair_scd2_dates} WHERE repaired
UNION ALL
SELECT NULL, 'dim_customer', customer_id || '#' || version, 'region', v.region, patch
FROM ${customer_versions} v JOIN (
    SELECT customer_id, if(method = 'kept', NULL, f.region) AS patch
    FROM customers_delta JOIN ${fill_region_from_lookup} f
        ON entity = 'customers_delta' AND id = row_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, row_id DESC) = 1
) USING (customer_id)
WHERE is_current AND patch IS NOT NULL AND patch IS DISTINCT FROM v.region
UNION ALL
SELECT if(entity = 'customers_delta', 'region', 'geography'), entity, id::TEXT, 'region',
       old_region, region
FROM ${fill_region_from_lookup} WHERE method <> 'kept'
UNION ALL
SELECT 'shipping', 'order_headers_delta', row_id::TEXT, 'ship_region', NULL, ship_region
FROM filled_shipping WHERE region_filled
UNION ALL
SELECT 'shipping', 'order_headers_delta', row_id::TEXT, 'ship_postal_code', NULL, ship_postal_code
FROM filled_shipping WHERE postal_code_filled
UNION ALL
SELECT DISTINCT 'geography', 'customers', customer_id, 'region', c.region, i.region
FROM ${infer_customer_region} i JOIN customers c USING (customer_id)
UNION ALL
SELECT 'geography', 'order_headers', order_id::TEXT, 'ship_region', NULL, ship_region
FROM ${inherit_ship_region} WHERE inherited
UNION ALL
SELECT 'contact', entity, id, 'fax', old.fax, new.fax
FROM ${fill_fax_placeholder} new JOIN (
    SELECT 'customers' AS entity, customer_id AS id, fax FROM customers
    UNION SELECT 'suppliers', supplier_id::TEXT, fax FROM suppliers
) old USING (entity, id)
WHERE is_generated
UNION ALL
SELECT 'contact', 'suppliers', supplier_id::TEXT, 'home_page', old.home_page, new.home_page
FROM ${fill_home_page} new JOIN suppliers old USING (supplier_id) WHERE is_generated
UNION ALL
SELECT 'country', 'country_stats', country, 'minimum_wage', NULL, printf('%.2f', minimum_wage)
FROM ${impute_minimum_wage} WHERE imputed
