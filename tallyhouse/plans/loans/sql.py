"""Reference DuckDB SQL for the loan analyses. Tests use it for expected results; it is not optimized for scale."""

_AS_OF = "DATE '2022-12-08'"


def _arrears_ctes(
    suffix: str = "",
    orders: str = "loan_orders",
    plan: str = "loan_plan",
    payments: str = "loan_payments",
) -> str:
    """Build the CTEs from ``instalments`` through ``daily``, appending ``suffix`` to each CTE name."""
    return f"""
instalments{suffix} AS (
    SELECT order_id, plan_at, max(plan_sum_total) AS due FROM {plan} WHERE plan_at IS NOT NULL GROUP BY ALL
), paid{suffix} AS (
    SELECT i.order_id, plan_at,
           row_number() OVER (PARTITION BY i.order_id ORDER BY plan_at)::INT AS instalment_no,
           due, count(paid_at) AS payments, coalesce(sum(paid_sum), 0)::DECIMAL(28,2) AS paid_to_date,
           (due - paid_to_date)::DECIMAL(28,2) AS shortfall
    FROM instalments{suffix} i
    LEFT JOIN {payments} p ON i.order_id = p.order_id AND paid_at::DATE <= plan_at::DATE
    GROUP BY i.order_id, plan_at, due
), shortfalls{suffix} AS (
    SELECT order_id, plan_at, row_number() OVER (PARTITION BY order_id ORDER BY plan_at)::INT AS n_payment,
           shortfall
    FROM paid{suffix} WHERE payments > 0
), overdue{suffix} AS (
    SELECT s.*, closed_at, closed_at IS NOT NULL AS is_closed
    FROM shortfalls{suffix} s LEFT JOIN {orders} USING (order_id)
    WHERE shortfall > 0.01 AND (closed_at IS NULL OR plan_at <= closed_at)
), daily{suffix} AS (
    SELECT plan_at::DATE AS due_date, count(*) AS instalments, sum(shortfall)::DECIMAL(28,2) AS amount,
           max(shortfall) AS largest_shortfall
    FROM overdue{suffix} WHERE plan_at::DATE <= {_AS_OF} GROUP BY due_date
)"""


def _moving_average_sql(column: str) -> str:
    window = "(ORDER BY due_date ROWS 4 PRECEDING)"
    return f"CASE WHEN count(*) OVER {window} = 5 THEN avg({column}) OVER {window} END"


_OVERDUE = f"WITH {_arrears_ctes()}"

_ASSESSED = f"""{_OVERDUE}, assessed AS (
    SELECT p.*, put_at, shortfall > 0.01 AS is_overdue
    FROM paid p LEFT JOIN loan_orders USING (order_id)
    WHERE shortfall IS NOT NULL AND (closed_at IS NULL OR plan_at <= closed_at) AND plan_at::DATE <= {_AS_OF}
)"""

_IS_REPORTED = "order_id IN (SELECT order_id FROM loan_unit_reports)"

_FILE_LINES = r"""
WITH files AS (
    SELECT *, string_split_regex(file_text, '\r?\n') AS lines FROM loan_files
), file_lines AS (
    SELECT file_id, folder, file_name, string_split(lines[1], ',') AS header, unnest(lines[2:]) AS line
    FROM files
), file_fields AS (
    SELECT *, string_split(line, ',') AS fields FROM file_lines WHERE line <> ''
)"""

_AMOUNT = r"'-?[0-9]{1,15}(\.[0-9]+)?'"
_TIME = r"'\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'"

_LOADED = f"""{_FILE_LINES}, loaded AS (
    SELECT folder, replace(file_name, '.csv', '') AS table_name, try_cast(fields[1] AS BIGINT) AS order_id,
           try_cast(fields[2] AS TIMESTAMP) AS event_at,
           if(len(fields) = 5, try_cast(fields[3] AS TIMESTAMP), NULL) AS put_at,
           if(len(fields) = 5, try_cast(fields[4] AS TIMESTAMP), NULL) AS closed_at,
           try_cast(fields[-1] AS DECIMAL(18,2)) AS amount
    FROM file_fields
    WHERE len(fields) = CASE file_name WHEN 'orders.csv' THEN 5 WHEN 'plan.csv' THEN 3
                                       WHEN 'payments.csv' THEN 3 END
      AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
      AND (fields[-1] = '' OR regexp_full_match(fields[-1], {_AMOUNT}))
      AND list_bool_and([t = '' OR regexp_full_match(t, {_TIME}) AND try_cast(t AS TIMESTAMP) IS NOT NULL
                         FOR t IN fields[2:-2]])
)"""

FOLDER_LOAD_SQL = f"{_LOADED} SELECT * FROM loaded"

EXPORT_REJECTIONS_SQL = f"""{_FILE_LINES}, kinds(file_name, names) AS (
    VALUES ('orders.csv', ['order_id', 'created_at', 'put_at', 'closed_at', 'issued_sum']),
           ('plan.csv', ['order_id', 'plan_at', 'plan_sum_total']),
           ('payments.csv', ['order_id', 'paid_at', 'paid_sum'])
), checked AS (
    SELECT *, [CASE WHEN i = 1 THEN regexp_full_match(f, '[0-9]{{1,18}}') WHEN f = '' THEN true
                    WHEN i = len(names) THEN regexp_full_match(f, {_AMOUNT})
                    ELSE regexp_full_match(f, {_TIME}) AND try_cast(f AS TIMESTAMP) IS NOT NULL END
               FOR f, i IN fields] AS readable
    FROM file_fields JOIN kinds USING (file_name)
)
SELECT folder, replace(file_name, '.csv', '') AS table_name,
       CASE WHEN len(fields) <> len(names) THEN len(fields) || ' fields instead of ' || len(names)
            WHEN fields[1] = '' THEN 'no order_id'
            ELSE 'unreadable ' || names[list_position(readable, false)] END AS reason,
       count(*) AS lines
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

ARREARS_REPORT_SQL = f"""{_LOADED}, loaded_orders AS (
    SELECT order_id, max(closed_at) AS closed_at FROM loaded WHERE table_name = 'orders' GROUP BY order_id
), loaded_plan AS (
    SELECT order_id, event_at AS plan_at, amount AS plan_sum_total FROM loaded WHERE table_name = 'plan'
), loaded_payments AS (
    SELECT order_id, event_at AS paid_at, amount AS paid_sum FROM loaded WHERE table_name = 'payments'
), {_arrears_ctes("", "loaded_orders", "loaded_plan", "loaded_payments")}
SELECT due_date, instalments, amount, {_moving_average_sql("instalments")} AS instalments_mean,
       {_moving_average_sql("amount")} AS amount_mean,
       row_number() OVER (ORDER BY amount DESC, due_date) = 1 AS is_peak
FROM daily
"""

CSV_SCHEMA_INFERENCE_SQL = rf"""{_FILE_LINES}, headers AS (
    SELECT file_id, string_split(regexp_replace(lines[1], '^\x{{FEFF}}', ''), ',') AS header FROM files
), named AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM headers WHERE header <> ['']
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM file_fields WHERE len(fields) = len(header)
)
SELECT file_id, named.column_no, column_name,
       CASE WHEN count(nullif(cell, '')) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '(-?[0-9]{{1,18}})?')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS records, count(nullif(cell, '')) AS filled
FROM named LEFT JOIN cells USING (file_id, column_no) GROUP BY ALL
"""

AMOUNTS_IN_CENTS_SQL = f"""{_FILE_LINES}, written AS (
    SELECT file_id, fields[-1]::DECIMAL(38,20) AS written, (round(written, 2) * 100)::BIGINT AS cents
    FROM file_fields WHERE len(fields) = len(header) AND regexp_full_match(fields[-1], {_AMOUNT})
)
SELECT file_id, count(cents) AS amounts, count(*) FILTER (written <> round(written, 2)) AS noisy,
       coalesce(sum(cents), 0)::BIGINT AS total_cents, min(cents) AS min_cents, max(cents) AS max_cents
FROM loan_files LEFT JOIN written USING (file_id) GROUP BY file_id
"""

ORDERS_UPSERT_SQL = """
SELECT order_id, created_at, put_at, closed_at, issued_sum, exported_at
FROM (SELECT * FROM loan_orders UNION ALL BY NAME SELECT * FROM loan_order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
"""

OVERDUE_REFRESH_SQL = f"""{_OVERDUE}, earlier_payments AS (
    SELECT * FROM loan_payments WHERE loaded_at < DATE '2022-12-01'
), {_arrears_ctes("_old", payments="earlier_payments")}
SELECT order_id, plan_at,
       CASE WHEN o.shortfall IS NULL THEN 'added' WHEN n.shortfall IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.shortfall AS old_shortfall, n.shortfall AS new_shortfall
FROM overdue_old o FULL JOIN overdue n USING (order_id, plan_at)
WHERE o.shortfall IS DISTINCT FROM n.shortfall
"""

KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS table_rows,
           count(*) FILTER ({" IS NULL OR ".join(key_cols)} IS NULL) AS null_key_rows,
           count(DISTINCT ({", ".join(key_cols)})) FILTER ({" IS NOT NULL AND ".join(key_cols)} IS NOT NULL)
               AS distinct_keys,
           distinct_keys = table_rows AS is_unique,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM loan_orders)) AS orphan_rows
    FROM {table}
    """
    for table, key_cols in [
        ("loan_orders", ["order_id"]),
        ("loan_plan", ["order_id", "plan_at"]),
        ("loan_payments", ["order_id", "paid_at", "paid_sum"]),
    ]
)

REPORTED_LOOKUP_SQL = f"""
SELECT * FROM (
    SELECT 'loan_orders' AS table_name, order_id, created_at AS event_at, put_at, closed_at,
           issued_sum AS amount
    FROM loan_orders
    UNION ALL SELECT 'loan_plan', order_id, plan_at, NULL, NULL, plan_sum_total FROM loan_plan
    UNION ALL SELECT 'loan_payments', order_id, paid_at, NULL, NULL, paid_sum FROM loan_payments
) WHERE {_IS_REPORTED}
"""

PLAN_RESCALE_SQL = f"""
SELECT order_id, plan_at,
       if({_IS_REPORTED}, round(plan_sum_total * 0.01, 2), plan_sum_total)::DECIMAL(18,2) AS plan_sum_total,
       {_IS_REPORTED} AS was_rescaled
FROM loan_plan
"""

UNIT_ERROR_SUSPECTS_SQL = f"""
SELECT order_id, issued_sum, max(plan_sum_total) AS scheduled_total,
       scheduled_total::DOUBLE / issued_sum::DOUBLE AS ratio, {_IS_REPORTED} AS is_reported
FROM loan_orders JOIN loan_plan USING (order_id) WHERE issued_sum > 0
GROUP BY order_id, issued_sum HAVING scheduled_total >= 50 * issued_sum::DECIMAL(28,2)
"""

PAID_AS_OF_SQL = f"{_OVERDUE} SELECT * FROM paid"

SHORTFALLS_SQL = f"{_OVERDUE} SELECT * FROM shortfalls"

OVERDUE_SQL = f"{_OVERDUE} SELECT * FROM overdue"

OVERDUE_COUNTS_SQL = f"""{_OVERDUE}
SELECT is_closed, count(DISTINCT order_id) AS loans, count(*) AS instalments FROM overdue GROUP BY is_closed
"""

SHORTFALL_HISTOGRAM_SQL = f"""{_OVERDUE}, bins AS (
    SELECT unnest([false, true]) AS is_closed, n::INT AS bin_no, bin_no * 250 AS bin_low,
           bin_low + 250 AS bin_high
    FROM generate_series(1, 38) AS numbers(n)
)
SELECT b.*, count(shortfall) AS instalments
FROM bins b LEFT JOIN overdue o ON b.is_closed = o.is_closed AND shortfall >= bin_low
     AND (shortfall < bin_high OR bin_no = 38 AND shortfall = bin_high)
GROUP BY ALL
"""

SHORTFALL_STATS_SQL = f"""{_OVERDUE}
SELECT is_closed, count(*) AS instalments, avg(shortfall) AS mean_shortfall,
       quantile_cont(shortfall::DOUBLE, 0.05) AS p05, quantile_cont(shortfall::DOUBLE, 0.25) AS p25,
       quantile_cont(shortfall::DOUBLE, 0.5) AS p50, quantile_cont(shortfall::DOUBLE, 0.75) AS p75,
       quantile_cont(shortfall::DOUBLE, 0.95) AS p95
FROM overdue GROUP BY is_closed
"""

FIRST_OVERDUE_SQL = f"""{_OVERDUE}, per_loan AS (
    SELECT min(n_payment) AS first_overdue, count(*) AS missed FROM overdue GROUP BY order_id
), numbers AS (
    SELECT unnest(generate_series(min(first_overdue), max(first_overdue)))::INT AS first_overdue FROM per_loan
)
SELECT first_overdue, count(missed) AS loans, coalesce(sum(missed), 0)::BIGINT AS instalments
FROM numbers LEFT JOIN per_loan USING (first_overdue) GROUP BY first_overdue
"""

CONSECUTIVE_OVERDUE_SQL = f"""{_OVERDUE}, per_loan AS (
    SELECT a.order_id, (count(*) + 1)::INT AS in_a_row
    FROM overdue a JOIN overdue b ON a.order_id = b.order_id AND a.n_payment + 1 = b.n_payment
    GROUP BY a.order_id
), numbers AS (
    SELECT unnest(generate_series(min(in_a_row), max(in_a_row)))::INT AS in_a_row FROM per_loan
)
SELECT in_a_row, count(order_id) AS loans FROM numbers LEFT JOIN per_loan USING (in_a_row) GROUP BY in_a_row
"""

LONGEST_OVERDUE_RUN_SQL = f"""{_OVERDUE}, starts AS (
    SELECT order_id, plan_at AS run_start FROM overdue
    QUALIFY n_payment - 1 IS DISTINCT FROM lag(n_payment) OVER (PARTITION BY order_id ORDER BY plan_at)
), each_run AS (
    SELECT o.order_id, count(*) AS longest, run_start, max(plan_at) AS run_end
    FROM overdue o ASOF JOIN starts s ON o.order_id = s.order_id AND plan_at >= run_start GROUP BY ALL
)
SELECT order_id, sum(longest) OVER loan::BIGINT AS instalments, count(*) OVER loan AS runs,
       longest, run_start, run_end
FROM each_run WINDOW loan AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY longest DESC, run_start) = 1
"""

DAILY_COUNT_SQL = f"""{_OVERDUE}
SELECT due_date, instalments, {_moving_average_sql("instalments")} AS rolling_mean FROM daily
"""

DAILY_AMOUNT_SQL = f"""{_OVERDUE}
SELECT due_date, amount, {_moving_average_sql("amount")} AS rolling_mean FROM daily
"""

PEAK_DATE_SQL = f"""{_OVERDUE}
SELECT due_date, amount, instalments, largest_shortfall FROM daily ORDER BY amount DESC, due_date LIMIT 1
"""

PEAK_DRILLDOWN_SQL = f"""{_OVERDUE}
SELECT o.plan_at::DATE AS peak_date, order_id, shortfall, issued_sum, p.plan_at, plan_sum_total,
       rank() OVER (ORDER BY plan_sum_total DESC NULLS LAST) AS place
FROM overdue o LEFT JOIN loan_orders USING (order_id) JOIN loan_plan p USING (order_id)
WHERE o.plan_at::DATE = (SELECT due_date FROM daily ORDER BY amount DESC, due_date LIMIT 1)
"""

TREND_AFTER_REPAIR_SQL = f"""{_OVERDUE}, repaired_plan AS ({PLAN_RESCALE_SQL}),
{_arrears_ctes("_repaired", plan="repaired_plan")}
SELECT due_date, coalesce(b.instalments, 0) AS instalments_before,
       coalesce(a.instalments, 0) AS instalments_after,
       coalesce(b.amount, 0) AS amount_before, coalesce(a.amount, 0) AS amount_after
FROM daily b FULL JOIN daily_repaired a USING (due_date)
"""

OVERDUE_RATE_SQL = f"""{_ASSESSED}, rates AS (
    SELECT plan_at::DATE AS due_date, count(*) AS instalments, count(*) FILTER (is_overdue) AS overdue,
           count(*) FILTER (is_overdue AND payments = 0) AS overdue_unpaid,
           avg(is_overdue::INT) AS overdue_rate
    FROM assessed GROUP BY due_date
)
SELECT *, {_moving_average_sql("overdue_rate")} AS rolling_rate FROM rates
"""

MONTH_CYCLE_SQL = f"""{_ASSESSED}
SELECT n::INT AS day_of_month,
       (SELECT count(*) FROM loan_orders WHERE day(put_at) = n AND put_at::DATE <= {_AS_OF}) AS loans_issued,
       (SELECT count(*) FROM loan_payments WHERE day(paid_at) = n AND paid_at::DATE <= {_AS_OF}) AS payments,
       count(plan_at) AS instalments, count(*) FILTER (is_overdue) AS overdue,
       avg(is_overdue::INT) AS overdue_rate
FROM generate_series(1, 31) AS days(n) LEFT JOIN assessed ON day(plan_at) = n GROUP BY n
"""

VINTAGE_ARREARS_SQL = f"""{_ASSESSED}
SELECT date_trunc('month', put_at)::DATE AS vintage, instalment_no, count(*) AS instalments,
       count(*) FILTER (is_overdue) AS overdue, avg(is_overdue::INT) AS overdue_rate,
       sum(if(is_overdue, shortfall, 0))::DECIMAL(28,2) AS amount
FROM assessed WHERE put_at IS NOT NULL GROUP BY ALL
"""

CURE_TIMES_SQL = f"""{_ASSESSED}, balances AS (
    SELECT order_id, paid_at::DATE AS paid_on,
           sum(coalesce(sum(paid_sum), 0)) OVER (PARTITION BY order_id ORDER BY paid_on) AS balance
    FROM loan_payments WHERE paid_at::DATE <= {_AS_OF} GROUP BY order_id, paid_on
)
SELECT a.order_id, plan_at, shortfall, min(paid_on) AS cured_on,
       (coalesce(cured_on, {_AS_OF}) - plan_at::DATE)::INT AS days_overdue
FROM assessed a
LEFT JOIN balances b ON a.order_id = b.order_id AND paid_on > plan_at::DATE AND due - balance <= 0.01
WHERE is_overdue GROUP BY a.order_id, plan_at, shortfall
"""

ARREARS_STOCK_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(DATE '2022-06-01', {_AS_OF}, INTERVAL 1 DAY))::DATE AS book_date
), owed AS (
    SELECT book_date, order_id, max(plan_sum_total) AS due
    FROM days JOIN loan_plan ON plan_at::DATE <= book_date GROUP BY ALL
), received AS (
    SELECT book_date, order_id, sum(paid_sum) AS paid
    FROM days JOIN loan_payments ON paid_at::DATE <= book_date GROUP BY ALL
), behind AS (
    SELECT book_date, due - coalesce(paid, 0) AS gap
    FROM owed LEFT JOIN received USING (book_date, order_id) LEFT JOIN loan_orders USING (order_id)
    WHERE gap > 0.01 AND (closed_at IS NULL OR closed_at::DATE > book_date)
)
SELECT book_date, count(gap) AS loans, coalesce(sum(gap), 0)::DECIMAL(28,2) AS amount
FROM days LEFT JOIN behind USING (book_date) GROUP BY book_date
"""

_BANDS = """
WITH days AS (
    SELECT last_day(make_date(2022, unnest(range(6, 12)), 1)) AS book_date
), received AS (
    SELECT book_date, order_id, sum(paid_sum) AS paid
    FROM days JOIN loan_payments ON paid_at::DATE <= book_date GROUP BY ALL
), positions AS (
    SELECT book_date, order_id, max(gap) FILTER (gap > 0.01) AS behind,
           book_date - min(plan_at::DATE) FILTER (gap > 0.01) AS past_due
    FROM (SELECT *, plan_sum_total - coalesce(paid, 0) AS gap
          FROM days JOIN loan_plan ON plan_at::DATE <= book_date LEFT JOIN received USING (book_date, order_id))
    WHERE gap IS NOT NULL GROUP BY book_date, order_id
), bands AS (
    SELECT book_date, order_id, behind,
           CASE WHEN closed_at::DATE <= book_date THEN 'closed' WHEN past_due IS NULL THEN 'current'
                ELSE ['0-29', '30-59', '60-89', '90+'][least(past_due // 30, 3) + 1] END AS band
    FROM positions LEFT JOIN loan_orders USING (order_id)
)"""

AGEING_SQL = f"""{_BANDS}
SELECT book_date, band, count(*) AS loans, coalesce(sum(behind), 0)::DECIMAL(28,2) AS amount
FROM bands WHERE band <> 'closed' GROUP BY ALL
"""

ROLL_RATES_SQL = f"""{_BANDS}
SELECT a.book_date, a.band AS from_band, b.band AS to_band, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY a.book_date, a.band) AS share
FROM bands a JOIN bands b ON a.order_id = b.order_id AND b.book_date = last_day(a.book_date + 1)
WHERE a.band <> 'closed' GROUP BY a.book_date, a.band, b.band
"""

ARREARS_TREND_FIT_SQL = f"""{_OVERDUE}, points AS (
    SELECT series, span, due_date - {_AS_OF} AS x, if(series = 'amount', amount, instalments)::DOUBLE AS y
    FROM (VALUES ('instalments', 'all'), ('instalments', 'recent'), ('amount', 'all'), ('amount', 'recent'))
        AS wanted(series, span)
    LEFT JOIN daily ON span = 'all' OR due_date >= DATE '2022-11-09'
)
SELECT series, span, count(x) AS points, if(count(x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(x) > 1, regr_intercept(y, x), NULL) AS fitted_end,
       CASE sign(slope) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat' END AS direction
FROM points GROUP BY series, span
"""

CLOSING_PATTERNS_SQL = """
WITH schedules AS (
    SELECT order_id, max(plan_at)::DATE AS last_due, max(plan_sum_total) AS due FROM loan_plan GROUP BY ALL
), receipts AS (
    SELECT order_id, count(*) FILTER (paid_sum > 0) AS payments, sum(paid_sum) AS received
    FROM loan_payments GROUP BY ALL
)
SELECT CASE sign(closed_at::DATE - last_due) WHEN -1 THEN 'early' WHEN 0 THEN 'on_time' WHEN 1 THEN 'late'
            ELSE 'no_plan' END AS timing,
       CASE coalesce(payments, 0) WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'several' END AS payment_style,
       count(*) AS loans, coalesce(sum(issued_sum), 0)::DECIMAL(28,2) AS issued,
       coalesce(sum(due), 0)::DECIMAL(28,2) AS scheduled, coalesce(sum(received), 0)::DECIMAL(28,2) AS paid
FROM loan_orders LEFT JOIN schedules USING (order_id) LEFT JOIN receipts USING (order_id)
WHERE closed_at IS NOT NULL GROUP BY ALL
"""

REPAYMENT_PROFILE_SQL = f"""
WITH loans AS (
    SELECT order_id, put_at::DATE AS put_on, max(plan_at)::DATE - put_at::DATE AS term, max(plan_sum_total) AS total
    FROM loan_orders JOIN loan_plan USING (order_id)
    WHERE plan_at IS NOT NULL AND plan_sum_total IS NOT NULL
    GROUP BY order_id, put_at HAVING term > 0 AND total > 0 AND max(plan_at)::DATE <= {_AS_OF}
), entries AS (
    SELECT order_id, plan_at::DATE AS day, plan_sum_total AS due FROM loan_plan WHERE plan_at IS NOT NULL
    UNION ALL BY NAME
    SELECT order_id, paid_at::DATE AS day, paid_sum AS paid FROM loan_payments WHERE paid_at::DATE <= {_AS_OF}
), staged AS (
    SELECT *, greatest(1, least(11, ceil(10 * (day - put_on) / term))) AS own FROM entries JOIN loans USING (order_id)
), per_loan AS (
    SELECT order_id, ceil(term / 30)::INT AS term_months, stage::INT AS stage,
           coalesce(max(due) FILTER (own <= stage), 0) / total AS scheduled,
           coalesce(sum(paid) FILTER (own <= stage), 0) / total AS paid,
           count(*) FILTER (own = stage AND staged.paid >= total) AS lumps
    FROM staged, range(1, 12) AS stages(stage) GROUP BY order_id, term, total, stages.stage
)
SELECT term_months, stage, count(*) AS loans, avg(scheduled) AS scheduled_share, avg(paid) AS paid_share,
       count(*) FILTER (lumps > 0) AS lump_loans
FROM per_loan GROUP BY term_months, stage
"""

_REVERSALS = """booked AS (
    SELECT DISTINCT * FROM loan_payment_journal
), compared AS (
    SELECT r.*, o.payment_id AS original_id, o.paid_at AS original_at,
           coalesce(o.order_id = r.order_id AND o.paid_sum = -r.paid_sum AND o.paid_at <= r.paid_at, false) AS fits
    FROM booked r LEFT JOIN booked o ON o.payment_id = r.reverses_id WHERE r.paid_sum < 0
), reversals AS (
    SELECT *, CASE WHEN reverses_id IS NULL THEN 'no_reference' WHEN original_id IS NULL THEN 'unknown'
                   WHEN NOT fits THEN 'mismatch'
                   WHEN row_number() OVER (PARTITION BY reverses_id, fits ORDER BY paid_at, payment_id) > 1
                   THEN 'already_reversed' ELSE 'paired' END AS verdict
    FROM compared
), cleared AS (
    SELECT * FROM booked
    WHERE payment_id NOT IN (SELECT unnest([payment_id, reverses_id]) FROM reversals WHERE verdict = 'paired')
)"""

PAYMENT_REVERSALS_SQL = f"""WITH {_REVERSALS}
SELECT payment_id, order_id, paid_at, paid_sum, reverses_id, verdict,
       if(verdict = 'paired', original_at, NULL) AS original_paid_at,
       (paid_at::DATE - original_paid_at::DATE)::INT AS days_to_reversal
FROM reversals
"""

CLEARED_PAYMENTS_SQL = f"WITH {_REVERSALS} SELECT * FROM cleared"

OVERDUE_WHEN_CLEARED_SQL = f"""WITH {_REVERSALS}, {_arrears_ctes(payments="cleared")}
SELECT order_id, plan_at, shortfall FROM paid LEFT JOIN loan_orders USING (order_id)
WHERE shortfall > 0.01 AND (closed_at IS NULL OR plan_at <= closed_at) AND plan_at::DATE <= {_AS_OF}
"""
