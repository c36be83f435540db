-- Per (user, item): mean and least age of history events, the least capped at 10000.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
)
SELECT user_id, item_id, avg(a) AS mean_age, least(min(a), 10000) AS min_age FROM h GROUP BY user_id, item_id
