-- Purchases, revenue and buyers on days 0-27 after each counted item's release.
WITH dp AS (SELECT DISTINCT dt, user_id, purchase_id, item_id, payment_amount, release_date FROM purchase_daily),
p AS (SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS rd FROM dp),
b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM p),
items AS (
    SELECT item_id, min(rd) AS release_day FROM p GROUP BY item_id
),
counted AS (SELECT items.* FROM items, b WHERE release_day >= lo AND release_day <= hi - INTERVAL 27 DAY),
n AS (SELECT range::INTEGER AS day_since_release FROM range(28)),
x AS (
    SELECT date_diff('day', c.release_day, p.dt) AS d, p.purchase_id, p.payment_amount, p.user_id
    FROM p JOIN counted c ON p.item_id IS NOT DISTINCT FROM c.item_id
)
SELECT n.day_since_release, (SELECT count(*) FROM counted) AS items,
       count(x.purchase_id) AS purchases, coalesce(sum(x.payment_amount), 0)::BIGINT AS revenue,
       count(DISTINCT x.user_id) AS buyers
FROM n LEFT JOIN x ON x.d = n.day_since_release
GROUP BY n.day_since_release
