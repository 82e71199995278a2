-- The products whose category is listed.
SELECT product_id, name AS category_name
FROM products JOIN code_lists ON list_name = 'category' AND id = category_id
