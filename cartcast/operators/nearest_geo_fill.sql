-- Each unlocated row of a located user filled from the same hour or the nearest located row (earlier on ties, then smallest seq).
WITH s AS (SELECT seq, user_id, user_geohash, strptime(time, '%Y-%m-%d %H') AS ts FROM shop_actions),
loc AS (SELECT * FROM s WHERE user_geohash IS NOT NULL),
unl AS (SELECT * FROM s WHERE user_geohash IS NULL AND user_id IN (SELECT user_id FROM loc)),
cand AS (
    SELECT u.seq, u.user_id, l.seq AS source_seq, l.user_geohash AS g,
        abs(epoch(l.ts) - epoch(u.ts)) AS d, l.ts AS lts
    FROM unl u JOIN loc l ON u.user_id = l.user_id
),
nearest AS (
    SELECT seq, user_id, source_seq, substr(g, 1, 1) AS geo_1, substr(g, 1, 2) AS geo_2, substr(g, 1, 3) AS geo_3, substr(g, 1, 4) AS geo_4
    FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY d, lts, source_seq) AS rn FROM cand) WHERE rn = 1
)
SELECT * FROM nearest
