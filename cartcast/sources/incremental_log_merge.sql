-- After all landing batches are merged by seq: exactly the log, one row per seq.
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category, time, loaded_at FROM shop_actions
