-- Per (category, item): the item's share of its category and its conversion lift over it.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
hc AS (SELECT * FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows)),
i AS (
    SELECT item_category, item_id, count(DISTINCT user_id) AS u,
        count(*) FILTER (WHERE behavior_type = 1) AS n1, count(*) FILTER (WHERE behavior_type = 3) AS n3,
        count(*) FILTER (WHERE behavior_type = 4) AS n4,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 1) AS u1,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 3) AS u3,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 4) AS u4
    FROM hc GROUP BY item_category, item_id
),
c AS (
    SELECT item_category, count(DISTINCT user_id) AS u,
        count(*) FILTER (WHERE behavior_type = 1) AS n1, count(*) FILTER (WHERE behavior_type = 3) AS n3,
        count(*) FILTER (WHERE behavior_type = 4) AS n4,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 1) AS u1,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 3) AS u3,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 4) AS u4
    FROM hc GROUP BY item_category
)
SELECT i.item_category, i.item_id,
    i.u / (c.u + 1) AS user_share,
    i.n1 / (c.n1 + 1) AS click_share, i.u1 / (c.u1 + 1) AS click_user_share,
    i.n3 / (c.n3 + 1) AS cart_share, i.u3 / (c.u3 + 1) AS cart_user_share,
    i.n4 / (c.n4 + 1) AS buy_share, i.u4 / (c.u4 + 1) AS buy_user_share,
    (i.n4 / (i.n1 + 1)) / (c.n4 / (c.n1 + 1) + 0.00001) AS buy_click_lift,
    (i.n4 / (i.n3 + 1)) / (c.n4 / (c.n3 + 1) + 0.00001) AS buy_cart_lift,
    (i.u4 / (i.u1 + 1)) / (c.u4 / (c.u1 + 1) + 0.0001) AS buyer_click_lift,
    (i.u4 / (i.u3 + 1)) / (c.u4 / (c.u3 + 1) + 0.0001) AS buyer_cart_lift
FROM i JOIN c USING (item_category)
