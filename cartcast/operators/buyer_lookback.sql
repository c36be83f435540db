-- For buyers of 2014-12-18 on catalog items: activity on each of the 30 earlier days.
WITH ev AS (
    SELECT DISTINCT user_id, CAST(strptime(substr(time, 1, 10), '%Y-%m-%d') AS DATE) AS day
    FROM shop_actions WHERE item_id IN (SELECT item_id FROM catalog_rows)
),
cohort AS (SELECT DISTINCT user_id FROM ev WHERE day = DATE '2014-12-18' AND user_id IN (
    SELECT user_id FROM shop_actions WHERE behavior_type = 4 AND substr(time, 1, 10) = '2014-12-18'
      AND item_id IN (SELECT item_id FROM catalog_rows))),
lags AS (SELECT CAST(k AS INTEGER) AS lag, CAST(DATE '2014-12-18' - CAST(k AS INTEGER) AS DATE) AS day FROM range(1, 31) t(k))
SELECT l.lag, l.day,
    (SELECT count(*) FROM ev WHERE ev.day = l.day) AS active_users,
    (SELECT count(*) FROM ev WHERE ev.day = l.day AND ev.user_id IN (SELECT user_id FROM cohort)) AS active_buyers,
    (SELECT count(DISTINCT user_id) FROM ev WHERE ev.day >= l.day AND ev.day < DATE '2014-12-18'
        AND ev.user_id IN (SELECT user_id FROM cohort)) AS seen_buyers
FROM lags l
