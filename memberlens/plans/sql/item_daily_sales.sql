-- Daily purchases, buyers, guest purchases, revenue and free purchases per item.
WITH dp AS (SELECT DISTINCT dt, user_id, purchase_id, item_id, payment_amount, release_date FROM purchase_daily)
SELECT dt, item_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       count(*) FILTER (WHERE user_id IS NULL) AS guest_purchases,
       coalesce(sum(payment_amount), 0)::BIGINT AS revenue,
       count(*) FILTER (WHERE payment_amount = 0) AS free_purchases
FROM dp GROUP BY dt, item_id
