-- Users and revenue per month by number of purchase days.
WITH dp AS (SELECT DISTINCT dt, user_id, purchase_id, item_id, payment_amount, release_date FROM purchase_daily),
days AS (SELECT user_id, date_trunc('month', dt)::DATE AS month, count(DISTINCT dt) AS n FROM purchase_daily WHERE user_id IS NOT NULL GROUP BY 1, 2),
rev AS (SELECT user_id, date_trunc('month', dt)::DATE AS month, sum(payment_amount) AS revenue FROM dp WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT days.month, CASE WHEN n >= 5 THEN '5+' ELSE n::VARCHAR END AS bucket, count(*) AS users, sum(revenue)::BIGINT AS revenue
FROM days LEFT JOIN rev ON days.user_id = rev.user_id AND days.month = rev.month
GROUP BY 1, 2
