-- Precision, recall and F-measure of the fixed-score candidates at every least score.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
p AS (
    SELECT user_id, item_id,
        count(*) FILTER (WHERE behavior_type = 1) + 10 * count(*) FILTER (WHERE behavior_type IN (2, 3)) AS score
    FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows)
    GROUP BY user_id, item_id
    HAVING min(a) FILTER (WHERE behavior_type = 1) < 72 AND count(*) FILTER (WHERE behavior_type = 4) = 0
),
kept AS (SELECT * FROM p WHERE user_id NOT IN (SELECT user_id FROM h WHERE behavior_type = 4 AND a < 10)),
bought AS (
    SELECT DISTINCT user_id, item_id FROM shop_actions
    WHERE behavior_type = 4 AND time >= '2014-12-18 00' AND time < '2014-12-19 00'
      AND item_id IN (SELECT item_id FROM catalog_rows)
),
c AS (
    SELECT DISTINCT score AS threshold, count(*) OVER up AS predicted, count(b.user_id) OVER up AS hits,
        (SELECT count(*) FROM bought) AS truth
    FROM kept LEFT JOIN bought b USING (user_id, item_id)
    WINDOW up AS (ORDER BY score DESC RANGE UNBOUNDED PRECEDING)
),
m AS (
    SELECT *, hits / (predicted + 0.00001) AS precision, CASE WHEN truth = 0 THEN 0.0 ELSE hits / truth END AS recall
    FROM c
)
SELECT *, 2 * precision * recall / (precision + recall + 0.00001) AS f1 FROM m
