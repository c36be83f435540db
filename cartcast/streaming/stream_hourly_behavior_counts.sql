-- Events and distinct users per hour and behaviour over rows landed at most 48 hours after their hour.
WITH r AS (SELECT *, strptime(time, '%Y-%m-%d %H') AS ts FROM shop_actions)
SELECT ts, behavior_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM r WHERE loaded_at <= ts + INTERVAL 48 HOUR
GROUP BY ts, behavior_type
