SELECT region_code, category_id, category_name FROM categories
