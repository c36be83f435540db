-- The behaviour table after a replace load: every log row with its hour as a timestamp.
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category, strptime(time, '%Y-%m-%d %H') AS ts
FROM shop_actions
