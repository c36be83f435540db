-- Per user and calendar day, the count of each behaviour, late rows included.
SELECT user_id, CAST(strptime(time, '%Y-%m-%d %H') AS DATE) AS event_date,
    count(*) FILTER (WHERE behavior_type = 1) AS n_click,
    count(*) FILTER (WHERE behavior_type = 2) AS n_collect,
    count(*) FILTER (WHERE behavior_type = 3) AS n_cart,
    count(*) FILTER (WHERE behavior_type = 4) AS n_buy
FROM shop_actions GROUP BY user_id, CAST(strptime(time, '%Y-%m-%d %H') AS DATE)
