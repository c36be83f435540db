-- Located log events (repeats count) and the users with at least one.
SELECT count(*) AS located_events, count(DISTINCT user_id) AS located_users
FROM shop_actions WHERE user_geohash IS NOT NULL
