-- The exported log read back: every row, nulls kept.
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category, time FROM shop_actions
