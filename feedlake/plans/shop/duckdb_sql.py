"""DuckDB SQL equivalents of the shop jobs, run against the same datasets."""

ORDERS_WITH_BUYERS_SQL = "SELECT * FROM shop_orders JOIN shop_users ON users_id = uid"

ORDERS_WITH_ZONES_SQL = """
SELECT shop_orders.*, zone
FROM shop_orders
JOIN (VALUES ('QA', 'north'), ('QB', 'north'), ('QD', 'east'), ('QE', 'south'), ('QF', 'west'),
             ('QG', 'west'), ('QZ', 'islands')) AS zones (state, zone) USING (state)
"""

TOTALS_BY_HOME_STATE_SQL = f"""
SELECT user_state, items, count(*) AS order_count, count(DISTINCT uid) AS buyers,
       sum(coalesce(quantity, 0))::BIGINT AS total_quantity,
       round(sum(coalesce(amount, 0)), 2) AS total_amount
FROM ({ORDERS_WITH_BUYERS_SQL}) GROUP BY ALL
"""

ORDERS_WITHOUT_BUYERS_SQL = """
SELECT *, if(users_id IS NULL, 'no_buyer', 'unknown_buyer') AS reason
FROM shop_orders ANTI JOIN shop_users ON users_id = uid
"""
