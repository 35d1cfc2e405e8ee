-- Item days whose revenue is far from the median of the same weekday in the eight weeks before.
WITH earned AS (
    SELECT item_id, dt, coalesce(sum(payment_amount), 0)::BIGINT AS revenue
    FROM (SELECT DISTINCT purchase_id, item_id, dt, payment_amount FROM purchase_daily WHERE item_id IS NOT NULL) GROUP BY ALL
),
days AS (
    SELECT item_id, unnest(generate_series(min(dt), (SELECT max(dt) FROM purchase_daily), INTERVAL 1 DAY))::DATE AS dt FROM earned GROUP BY item_id
),
filled AS (SELECT item_id, dt, coalesce(revenue, 0) AS revenue FROM days LEFT JOIN earned USING (item_id, dt)),
levels AS (
    SELECT a.item_id, a.dt, any_value(a.revenue) AS revenue, median(b.revenue) AS expected, list(b.revenue) AS earlier
    FROM filled a JOIN filled b ON a.item_id = b.item_id AND a.dt - b.dt IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY a.item_id, a.dt HAVING count(*) >= 4 AND median(b.revenue) > 0
),
spreads AS (SELECT item_id, dt, revenue, expected, median(abs(v - expected)) AS spread FROM (SELECT *, unnest(earlier) AS v FROM levels) GROUP BY ALL)
SELECT dt, item_id, revenue, expected, spread FROM spreads WHERE abs(revenue - expected) > 3 * spread
