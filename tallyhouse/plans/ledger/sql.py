"""Reference DuckDB SQL for the ledger results. The tests compare against these queries; they aren't tuned for scale."""

from tallyhouse.plans.ledger.labels import KNOWN_LABELS

_MONTHS = """['январь', 'февраль', 'март', 'апрель', 'май', 'июнь',
              'июль', 'август', 'сентябрь', 'октябрь', 'ноябрь', 'декабрь']"""

_DEALS = f"""
WITH marked AS (
    SELECT *, client_id IS NOT NULL OR deal_sum IS NOT NULL OR receiving_date IS NOT NULL
              OR coalesce(sale, new_current, unnamed_5, document_state, unnamed_8) IS NOT NULL AS is_deal,
           status IS DISTINCT FROM 'ВНУТРЕННИЙ' AS is_external
    FROM ledger_rows
), headings AS (
    SELECT sheet_id, row_id, status AS heading,
           CASE WHEN regexp_full_match(status, '[^ ]+ [0-9]{{4}}') THEN
               make_date(right(status, 4)::INT, list_position({_MONTHS}, lower(split_part(status, ' ', 1))), 1)
           END AS report_date
    FROM marked WHERE NOT is_deal AND status IS NOT NULL
), deals AS (
    SELECT m.row_id, m.sheet_id, client_id, deal_sum, status,
           if(is_external, sale, NULL) AS sale,
           if(is_external, new_current, NULL) AS new_current,
           if(is_external, document_state, NULL) AS document_state,
           if(is_external, receiving_date, NULL) AS receiving_date,
           report_date
    FROM marked m ASOF LEFT JOIN headings h ON m.sheet_id = h.sheet_id AND m.row_id > h.row_id
    WHERE is_deal
)"""

_NOT_OVERDUE = "status IS DISTINCT FROM 'ПРОСРОЧЕНО'"
_TIERED = "(deal_sum::DECIMAL(24,2) * if(deal_sum > 10000, 0.05, 0.03))::DECIMAL(28,4)"
_ONGOING_BEFORE_JULY = (
    f"new_current = 'текущая' AND {_NOT_OVERDUE} AND report_date < DATE '2021-07-01'"
)
_CARRIED = f"{_ONGOING_BEFORE_JULY} AND receiving_date > TIMESTAMP '2021-07-01'"


def _bonuses_sql(deals_table: str) -> str:
    return f"""
    SELECT *, if(new_current = 'новая', deal_sum::DECIMAL(24,2) * 0.07, {_TIERED}) AS bonus
    FROM {deals_table}
    WHERE document_state = 'оригинал' AND sale IS NOT NULL AND deal_sum IS NOT NULL
      AND report_date IS NOT NULL AND receiving_date IS NOT NULL AND status IS DISTINCT FROM 'ВНУТРЕННИЙ'
      AND (new_current = 'новая' AND status = 'ОПЛАЧЕНО' OR new_current = 'текущая' AND {_NOT_OVERDUE})
    """


def _repair_label_sql(name: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{label.upper()}' THEN '{label}'" for label in KNOWN_LABELS[name]
    )
    return f"CASE translate(upper(trim({name}, ' ')), 'ABCEHKMOPTXY', 'АВСЕНКМОРТХУ') {when_clauses} ELSE {name} END"


_BONUSES = f"{_DEALS}, bonuses AS ({_bonuses_sql('deals')})"

DEALS_SQL = f"{_DEALS} SELECT * FROM deals"

EMPTY_COLUMNS_SQL = """
WITH cells AS (
    UNPIVOT (SELECT sheet_id, COLUMNS(* EXCLUDE (row_id, sheet_id)) IS NULL FROM ledger_rows)
    ON COLUMNS(* EXCLUDE sheet_id) INTO NAME column_name VALUE is_missing
)
SELECT sheet_id, column_name, count(*) FILTER (is_missing) AS missing, bool_and(is_missing) AS empty_in_sheet,
       bool_and(bool_and(is_missing)) OVER (PARTITION BY column_name) AS empty_everywhere
FROM cells GROUP BY sheet_id, column_name
"""

LABEL_VALUES_SQL = f"""{_DEALS}
SELECT column_name, label_text, count(*) AS deals, count(DISTINCT sheet_id) AS sheets
FROM deals UNPIVOT INCLUDE NULLS (label_text FOR column_name IN (status, new_current, document_state))
GROUP BY ALL
"""

SHEET_PREVIEW_SQL = f"""{_DEALS}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) - 1 AS deal_no,
           count(*) OVER (PARTITION BY sheet_id) AS sheet_deals
    FROM deals
)
SELECT row_id, excerpt, sheet_id, deal_no, client_id, deal_sum, status, report_date
FROM (SELECT *, unnest(['head', 'slice', 'tail']) AS excerpt FROM numbered)
WHERE CASE excerpt WHEN 'head' THEN deal_no < 5 WHEN 'tail' THEN deal_no >= sheet_deals - 5
           ELSE deal_no BETWEEN 125 AND 129 OR deal_no BETWEEN 255 AND 257 END
"""

SECTION_RANGES_SQL = f"""{_DEALS}
SELECT h.row_id AS first_row_id, h.sheet_id, max(m.row_id) AS last_row_id, heading,
       year(report_date)::INT AS report_year, month(report_date)::INT AS report_month, report_date,
       count(*) FILTER (is_deal) AS deals
FROM marked m ASOF JOIN headings h ON m.sheet_id = h.sheet_id AND m.row_id >= h.row_id
GROUP BY ALL
"""

REVENUE_SQL = f"""{_DEALS}
SELECT count(*) AS deals, coalesce(sum(deal_sum), 0)::DECIMAL(28,2) AS revenue
FROM deals WHERE report_date = DATE '2021-07-01' AND {_NOT_OVERDUE}
"""

REVENUE_CURVE_SQL = f"""{_DEALS}
SELECT row_id, sheet_id, row_number() OVER in_order AS deal_no, deal_sum,
       if(deal_sum IS NULL, NULL, sum(deal_sum) OVER in_order)::DECIMAL(28,2) AS running_revenue
FROM deals WHERE report_date = DATE '2021-07-01' AND {_NOT_OVERDUE}
WINDOW in_order AS (ORDER BY sheet_id, row_id)
"""

REVENUE_TREND_SQL = f"""{_DEALS}, monthly AS (
    SELECT report_date, count(*) AS deals, count(DISTINCT client_id) AS distinct_clients,
           coalesce(sum(deal_sum), 0)::DECIMAL(28,2) AS revenue
    FROM deals WHERE report_date IS NOT NULL AND {_NOT_OVERDUE} GROUP BY report_date
)
SELECT *, (revenue - lag(revenue) OVER (ORDER BY report_date))::DECIMAL(28,2) AS revenue_change,
       sum(revenue) OVER (ORDER BY report_date)::DECIMAL(28,2) AS running_revenue
FROM monthly
"""

MANAGER_RANKING_SQL = f"""{_DEALS}
SELECT sale, coalesce(sum(deal_sum), 0)::DECIMAL(28,2) AS takings,
       row_number() OVER (ORDER BY takings DESC, sale) AS place
FROM deals WHERE report_date = DATE '2021-09-01' AND sale IS NOT NULL GROUP BY sale
"""

DEAL_MIX_SQL = f"""{_DEALS}
SELECT new_current, count(*) AS deals, row_number() OVER (ORDER BY count(*) DESC, new_current) AS place
FROM deals WHERE report_date = DATE '2021-10-01' AND new_current IS NOT NULL GROUP BY new_current
"""

DOCUMENT_COUNTS_SQL = f"""{_DEALS}
SELECT document_state, count(*) AS deals, row_number() OVER (ORDER BY count(*) DESC, document_state) AS place
FROM deals WHERE report_date = DATE '2021-06-01' AND document_state IS NOT NULL GROUP BY document_state
"""

ORIGINALS_RECEIVED_SQL = f"""{_DEALS}
SELECT report_date, date_trunc('month', receiving_date)::DATE AS received_month, count(*) AS originals,
       date_diff('month', report_date, received_month)::INT AS months_late
FROM deals WHERE document_state = 'оригинал' AND report_date IS NOT NULL AND receiving_date IS NOT NULL
GROUP BY report_date, received_month
"""

RECEIPT_TIMING_SQL = f"""{_DEALS}
SELECT row_id, report_date, receiving_date::DATE AS received_on,
       CASE WHEN day(receiving_date) <= day(last_day(report_date))
            THEN report_date + (day(receiving_date) - 1)::INT END AS aligned_date,
       coalesce(date_trunc('month', receiving_date) = report_date, false) AS same_month,
       (epoch_us(receiving_date) - epoch_us(TIMESTAMP '2021-07-01')) // 1000000 AS seconds_from_cutoff,
       (receiving_date::DATE - DATE '2021-07-01')::INT AS days_from_cutoff
FROM deals
"""

NEW_DEALS_ELIGIBLE_SQL = f"""{_DEALS}
SELECT row_id, sheet_id, client_id, sale, deal_sum, report_date, receiving_date
FROM deals
WHERE new_current = 'новая' AND status = 'ОПЛАЧЕНО' AND report_date < DATE '2021-07-01'
  AND date_trunc('month', receiving_date) = report_date
"""

CARRYOVER_DEALS_SQL = f"""{_DEALS}
SELECT row_id, sheet_id, sale, deal_sum, report_date, receiving_date, {_TIERED} AS commission
FROM deals WHERE {_CARRIED}
"""

CARRYOVER_COMMISSION_SQL = f"""{_DEALS}
SELECT sale, count(*) AS deals, coalesce(sum({_TIERED}), 0)::DECIMAL(28,4) AS commission
FROM deals WHERE {_CARRIED} AND sale IS NOT NULL GROUP BY sale
"""

BONUS_BALANCE_SQL = f"""{_BONUSES}
SELECT sale, count(*) AS deals,
       sum(if(new_current = 'новая', bonus, 0))::DECIMAL(28,4) AS new_bonus,
       sum(if(new_current = 'текущая', bonus, 0))::DECIMAL(28,4) AS ongoing_bonus,
       sum(bonus)::DECIMAL(28,4) AS balance
FROM bonuses WHERE report_date < DATE '2021-07-01' AND receiving_date >= TIMESTAMP '2021-07-01'
GROUP BY sale
"""

BONUS_ROLLFORWARD_SQL = f"""{_BONUSES}, moves AS (
    SELECT sale, report_date AS bonus_month, bonus AS accrual, 0 AS payment FROM bonuses
    UNION ALL
    SELECT sale, greatest(report_date, date_trunc('month', receiving_date)::DATE), 0, bonus FROM bonuses
)
SELECT sale, bonus_month, sum(accrual)::DECIMAL(28,4) AS accrued, sum(payment)::DECIMAL(28,4) AS paid,
       sum(sum(accrual - payment)) OVER (PARTITION BY sale ORDER BY bonus_month)::DECIMAL(28,4)
           AS closing_balance
FROM moves GROUP BY sale, bonus_month
"""

WHOLE_DAY_REPORT_SQL = f"""{_DEALS}
SELECT sale,
       coalesce(sum(deal_sum) FILTER (report_date = DATE '2021-07-01' AND {_NOT_OVERDUE}), 0)::DECIMAL(28,2)
           AS july_revenue,
       coalesce(sum(deal_sum) FILTER (report_date = DATE '2021-09-01'), 0)::DECIMAL(28,2)
           AS september_takings,
       coalesce(sum({_TIERED}) FILTER ({_ONGOING_BEFORE_JULY} AND receiving_date >= DATE '2021-07-02'), 0)
           ::DECIMAL(28,4) AS commission
FROM deals WHERE sale IS NOT NULL GROUP BY sale
"""

CLIENT_CONCENTRATION_SQL = f"""{_DEALS}, clients AS (
    SELECT client_id, count(*) AS deals, coalesce(sum(deal_sum), 0)::DECIMAL(28,2) AS revenue
    FROM deals WHERE client_id IS NOT NULL AND {_NOT_OVERDUE} GROUP BY client_id
)
SELECT *, row_number() OVER largest AS place,
       sum(revenue) OVER largest / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM clients WINDOW largest AS (ORDER BY revenue DESC, client_id)
"""

DOUBLE_ENTRIES_SQL = f"""{_DEALS}
SELECT row_id, min(row_id) OVER equals AS first_row_id, count(*) OVER equals AS copies,
       sheet_id, report_date, sale, deal_sum
FROM deals
WINDOW equals AS (PARTITION BY sheet_id, report_date, client_id, deal_sum, status, sale, new_current,
                               document_state, receiving_date)
QUALIFY row_id > first_row_id
"""

BONUS_AFTER_REPAIR_SQL = f"""{_BONUSES}, repaired AS (
    SELECT * REPLACE ({", ".join(f"{_repair_label_sql(name)} AS {name}" for name in KNOWN_LABELS)}) FROM deals
), repaired_bonuses AS ({_bonuses_sql("repaired")})
SELECT changed.sale, count(*) AS deals, coalesce(sum(b.bonus), 0)::DECIMAL(28,4) AS bonus_before,
       coalesce(sum(a.bonus), 0)::DECIMAL(28,4) AS bonus_after
FROM (SELECT * FROM repaired EXCEPT SELECT * FROM deals) changed
LEFT JOIN bonuses b USING (row_id) LEFT JOIN repaired_bonuses a USING (row_id)
WHERE changed.sale IS NOT NULL GROUP BY changed.sale
"""

CLIENT_RETENTION_SQL = f"""{_DEALS}, counted AS (
    SELECT *, min(report_date) OVER (PARTITION BY client_id) AS cohort
    FROM deals WHERE client_id IS NOT NULL AND report_date IS NOT NULL AND {_NOT_OVERDUE}
), cohorts AS (
    SELECT cohort, count(DISTINCT client_id) AS cohort_clients FROM counted GROUP BY cohort
)
SELECT cohort, report_date, date_diff('month', cohort, report_date)::INT AS months_since, cohort_clients,
       count(DISTINCT client_id) AS active_clients, active_clients / cohort_clients AS retention,
       coalesce(sum(deal_sum), 0)::DECIMAL(28,2) AS revenue
FROM counted JOIN cohorts USING (cohort) GROUP BY cohort, report_date, cohort_clients
"""
