-- Number of catalog items at each count of cart and buy events over the whole log.
WITH i AS (
    SELECT item_id, count(*) AS k FROM shop_actions
    WHERE behavior_type IN (3, 4) AND item_id IN (SELECT item_id FROM catalog_rows)
    GROUP BY item_id
)
SELECT k AS cart_buy_events, count(*) AS n_items FROM i GROUP BY k
