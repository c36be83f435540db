-- The purchase lag curve averaged over both cutoffs at each behaviour and age.
WITH cut AS (SELECT * FROM (VALUES (TIMESTAMP '2014-12-17 00:00:00'), (TIMESTAMP '2014-12-18 00:00:00')) t(cutoff)),
ev AS (SELECT *, strptime(time, '%Y-%m-%d %H') AS ts FROM shop_actions),
s AS (
    SELECT DISTINCT cut.cutoff, user_id, item_id FROM ev JOIN cut ON ev.ts >= cut.cutoff AND ev.ts < cut.cutoff + INTERVAL 24 HOUR
    WHERE behavior_type = 4 AND item_id IN (SELECT item_id FROM catalog_rows)
),
ns AS (SELECT cutoff, count(*) AS n FROM s GROUP BY cutoff),
hist AS (
    SELECT cut.cutoff, ev.*, datediff('hour', ev.ts, cut.cutoff) AS a FROM ev JOIN cut ON ev.ts < cut.cutoff
),
present AS (SELECT DISTINCT cutoff, behavior_type, a FROM hist),
hits AS (
    SELECT cutoff, behavior_type, a, count(*) AS n FROM (
        SELECT DISTINCT hist.cutoff, user_id, item_id, behavior_type, user_geohash, item_category, time, a
        FROM hist JOIN s USING (cutoff, user_id, item_id)
    ) GROUP BY cutoff, behavior_type, a
),
curve AS (
    SELECT p.cutoff, CAST(p.behavior_type AS INTEGER) AS behavior_type, p.a AS age_h,
        coalesce(hits.n, 0) / ns.n AS probability
    FROM present p JOIN ns USING (cutoff) LEFT JOIN hits USING (cutoff, behavior_type, a)
)
SELECT behavior_type, age_h, avg(probability) AS mean_probability FROM curve GROUP BY behavior_type, age_h
