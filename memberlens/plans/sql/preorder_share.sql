-- Monthly share of purchases made before release.
WITH dp AS (SELECT DISTINCT dt, user_id, purchase_id, item_id, payment_amount, release_date FROM purchase_daily),
p AS (SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS rd FROM dp)
SELECT date_trunc('month', dt)::DATE AS month, count(*) AS purchases,
       count(*) FILTER (WHERE rd > dt) AS preorders,
       count(*) FILTER (WHERE rd IS NULL) AS unknown_release,
       coalesce(sum(payment_amount), 0)::BIGINT AS revenue,
       coalesce(sum(payment_amount) FILTER (WHERE rd > dt), 0)::BIGINT AS preorder_revenue,
       (count(*) FILTER (WHERE rd > dt) / count(*))::DOUBLE AS preorder_rate
FROM p GROUP BY 1
