SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name,
       quantity_per_unit, unit_price, c.name AS category_name, c.detail AS category_description,
       s.company_name AS supplier_name, coalesce(standard_name, s.country) AS supplier_country,
       discontinued
FROM products
LEFT JOIN code_lists c ON c.list_name = 'category' AND c.id = category_id
LEFT JOIN suppliers s USING (supplier_id)
LEFT JOIN ${standard_names} ON s.country = short_name
