WITH payments AS (
    SELECT f.* FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
    JOIN dim_scenario USING (scenario_id)
    WHERE status_id = 1 AND transaction_type = 'Payment'
), customers AS (
    SELECT customer_id, min(transaction_time) AS first_of_all,
           max(transaction_time) FILTER (promotion_id IS NULL) AS last_full_price
    FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id
), reached AS (
    SELECT promotion_id, customer_id, min(transaction_time) AS first_time
    FROM payments WHERE promotion_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), won AS (
    SELECT promotion_id, count(*) AS num_customers,
           count(*) FILTER (first_time = first_of_all) AS new_customers,
           count(*) FILTER (last_full_price > first_time) AS later_full_price_customers
    FROM reached JOIN customers USING (customer_id) GROUP BY promotion_id
), brought AS (
    SELECT promotion_id, CAST(min(transaction_time) AS DATE) AS first_day,
           CAST(max(transaction_time) AS DATE) AS last_day, count(*) AS num_payments,
           CAST(coalesce(sum(discount_value), 0) AS BIGINT) AS total_discount,
           CAST(coalesce(sum(charged_amount), 0) AS BIGINT) AS total_charged
    FROM payments WHERE promotion_id IS NOT NULL GROUP BY promotion_id
)
SELECT promotion_id, first_day, last_day, num_payments, coalesce(num_customers, 0) AS num_customers,
       coalesce(new_customers, 0) AS new_customers,
       coalesce(later_full_price_customers, 0) AS later_full_price_customers, total_discount, total_charged
FROM brought LEFT JOIN won USING (promotion_id)
