-- Per item, the ten others that most of its buyers bought too.
WITH b AS (SELECT DISTINCT user_id, item_id FROM purchase_daily WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
buyers AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
pairs AS (
    SELECT x.item_id, y.item_id AS companion_id, count(*) AS shared_buyers
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY shared_buyers DESC, companion_id) AS companion_rank,
       companion_id, shared_buyers, shared_buyers / n AS buyer_share
FROM pairs JOIN buyers USING (item_id) QUALIFY companion_rank <= 10
