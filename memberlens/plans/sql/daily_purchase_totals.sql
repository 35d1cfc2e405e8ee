-- Sum of payment_amount per day and user.
SELECT dt, user_id, sum(payment_amount)::BIGINT AS payment FROM purchase_daily GROUP BY dt, user_id
