-- Number of users at each total of cart and buy events in the history.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
u AS (SELECT user_id, count(*) FILTER (WHERE behavior_type IN (3, 4)) AS k FROM h GROUP BY user_id)
SELECT k AS cart_buy_events, count(*) AS n_users FROM u GROUP BY k
