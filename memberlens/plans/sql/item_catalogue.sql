-- One row per item: its commonest valid release date and price, and its sales period.
WITH p AS (
    SELECT DISTINCT purchase_id, item_id, dt, payment_amount,
           CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS rd
    FROM purchase_daily WHERE item_id IS NOT NULL
),
d AS (SELECT item_id, rd, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, rd) AS place, count(*) OVER (PARTITION BY item_id) AS dates FROM p WHERE rd IS NOT NULL GROUP BY item_id, rd),
a AS (SELECT item_id, payment_amount, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, payment_amount) AS place FROM p WHERE payment_amount > 0 GROUP BY item_id, payment_amount)
SELECT p.item_id, any_value(d.rd) AS release_dt, coalesce(any_value(d.dates), 0) AS release_dates, any_value(a.payment_amount) AS list_price,
       min(p.dt) AS first_sale_dt, max(p.dt) AS last_sale_dt, count(DISTINCT p.purchase_id) AS purchases
FROM p LEFT JOIN d ON d.item_id = p.item_id AND d.place = 1 LEFT JOIN a ON a.item_id = p.item_id AND a.place = 1
GROUP BY p.item_id
