"""Reference SQL for the model queries expressible in SQL. The others are tested against NumPy."""

REPUBLISH_FACTOR_MODELS = """
SELECT 'item' AS model, 'user' AS side, user_id AS id, features FROM item_model_users
UNION ALL SELECT 'item', 'product', item_id, features FROM item_model_items
UNION ALL SELECT 'category', 'user', user_id, features FROM category_model_users
UNION ALL SELECT 'category', 'product', category_id, features FROM category_model_categories
"""
