-- Ten items with the most revenue per month.
WITH dp AS (SELECT DISTINCT dt, user_id, purchase_id, item_id, payment_amount, release_date FROM purchase_daily),
g AS (
    SELECT date_trunc('month', dt)::DATE AS month, item_id, coalesce(sum(payment_amount), 0)::BIGINT AS revenue,
           count(*) AS purchases, count(DISTINCT user_id) AS buyers
    FROM dp WHERE item_id IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, item_id ASC) AS item_rank FROM g)
SELECT month, item_rank::INTEGER AS item_rank, item_id, revenue, purchases, buyers FROM r WHERE item_rank <= 10
