WITH failures AS (
    SELECT row_number() OVER () AS rid, customer_id, transaction_time
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u WHERE status_id <> 1 AND customer_id IS NOT NULL
), windows AS (
    SELECT a.customer_id, a.rid, a.transaction_time AS t, COUNT(*) AS n
    FROM failures a JOIN failures b ON a.customer_id = b.customer_id
     AND b.transaction_time >= a.transaction_time
     AND b.transaction_time <= a.transaction_time + INTERVAL 10 MINUTE
    GROUP BY a.customer_id, a.rid, a.transaction_time
), totals AS (SELECT customer_id, COUNT(*) AS num_failed FROM failures GROUP BY customer_id)
SELECT w.customer_id, MIN(w.t) FILTER (WHERE w.n >= 3) AS first_burst_time,
       MAX(w.n) AS max_failures_10min, MAX(t.num_failed) AS num_failed
FROM windows w JOIN totals t USING (customer_id)
GROUP BY w.customer_id HAVING MAX(w.n) >= 3
