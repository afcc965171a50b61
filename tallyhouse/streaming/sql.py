"""Batch DuckDB SQL equivalents of the payment streams, used as reference queries in the tests."""

DAILY_TOTALS_SQL = """
WITH deliveries AS (
    SELECT paid_at, paid_sum, count(*) FILTER (loaded_at > paid_at + INTERVAL 72 HOURS) AS late,
           count(*) - late AS on_time
    FROM loan_payments WHERE order_id IS NOT NULL AND paid_at IS NOT NULL AND paid_sum IS NOT NULL
    GROUP BY order_id, paid_at, paid_sum
)
SELECT paid_at::DATE AS paid_on, count(*) FILTER (on_time > 0) AS payments,
       sum(if(on_time > 0, paid_sum, 0))::DECIMAL(28,2) AS amount,
       sum(greatest(on_time - 1, 0))::BIGINT AS redelivered, sum(late)::BIGINT AS late_rows
FROM deliveries GROUP BY paid_on
"""

LOAN_BALANCES_SQL = """
WITH receipts AS (
    SELECT order_id, count(*) AS payments, coalesce(sum(paid_sum), 0)::DECIMAL(28,2) AS paid,
           max(paid_at) AS last_paid_at
    FROM loan_payments WHERE order_id IS NOT NULL AND paid_at::DATE <= DATE '2022-12-08' GROUP BY order_id
), schedules AS (
    SELECT order_id, max(plan_sum_total) AS scheduled
    FROM loan_plan WHERE plan_at::DATE <= DATE '2022-12-08' GROUP BY order_id
)
SELECT r.*, coalesce(scheduled, 0) AS due, (due - paid)::DECIMAL(28,2) AS balance,
       balance > 0.01 AND closed_at IS NULL AS in_arrears
FROM receipts r LEFT JOIN schedules USING (order_id) LEFT JOIN loan_orders USING (order_id)
"""
