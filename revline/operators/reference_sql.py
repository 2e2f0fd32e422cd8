"""Reference SQL (DuckDB dialect) stating what the main analyses return.

Each constant is a complete query over the four tables registered as views
under their own names (``statement_lines``, ``credit_lines``,
``statement_files``, ``review_periods``). They are written the plain way --
one window per account, one join per total -- so that they check the fused,
skew-proof Spark plans independently. The test suite compares both.
"""

from __future__ import annotations


def _dmy(col: str) -> str:
    """Day-first date text to DATE; NULL for anything not accepted."""
    t = f"trim({col}, ' \t\n\r')"
    sep = "'^([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})$'"
    compact = "'^([0-9]{2})([0-9]{2})([0-9]{4})$'"

    def iso(p: str) -> str:
        return (
            f"try_cast(regexp_extract({t}, {p}, 3) || '-' || lpad(regexp_extract({t}, {p}, 2), 2, '0')"
            f" || '-' || lpad(regexp_extract({t}, {p}, 1), 2, '0') AS DATE)"
        )

    return (
        f"CASE WHEN regexp_full_match({t}, {sep}) THEN {iso(sep)} "
        f"WHEN regexp_full_match({t}, {compact}) THEN {iso(compact)} END"
    )


MOVEMENTS_CTES = f"""
copies AS (
    SELECT * FROM statement_lines
    QUALIFY row_number() OVER (
        PARTITION BY account_id, seq ORDER BY loaded_at DESC, file_name DESC) = 1
),
movements AS (
    SELECT account_id, seq,
           {_dmy('data_operazione')} AS op_date,
           {_dmy('data_valuta')} AS value_date,
           descrizione AS description,
           CAST(round(importo, 2) AS DECIMAL(18,2)) AS amount
    FROM copies
)"""

LEDGER_CTES = (
    MOVEMENTS_CTES
    + """,
running AS (
    SELECT m.*,
           sum(amount) OVER w AS sum_so_far,
           count(*) OVER w - count(amount) OVER w AS nulls_so_far
    FROM movements m
    WINDOW w AS (PARTITION BY account_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ledger_raw AS (
    SELECT r.account_id, r.seq, false AS is_opening, r.op_date, r.value_date, r.description, r.amount,
           CASE WHEN a.limit_effective_date IS NULL THEN a.credit_limit
                WHEN r.op_date IS NULL THEN NULL
                WHEN r.op_date >= a.limit_effective_date THEN a.credit_limit
                ELSE a.previous_limit END AS credit_limit,
           CASE WHEN a.account_id IS NULL OR a.opening_balance IS NULL OR r.nulls_so_far > 0 THEN NULL
                ELSE CAST(a.opening_balance + r.sum_so_far AS DECIMAL(18,2)) END AS balance
    FROM running r LEFT JOIN credit_lines a USING (account_id)
    UNION ALL
    SELECT account_id, NULL, true, NULL, NULL, NULL, opening_balance, NULL, opening_balance
    FROM credit_lines
),
ledger AS (
    SELECT *,
           CASE WHEN balance IS NULL THEN NULL
                WHEN balance >= 0 THEN 0.0
                WHEN credit_limit IS NULL THEN NULL
                WHEN credit_limit = 0 THEN 'Infinity'::DOUBLE
                ELSE -CAST(balance AS DOUBLE) / CAST(credit_limit AS DOUBLE) END AS utilization
    FROM ledger_raw
),
closing AS (
    SELECT account_id, seq, op_date, value_date, description, amount, credit_limit, balance, utilization,
           CAST(op_date - lead(op_date) OVER (PARTITION BY account_id ORDER BY op_date) AS INTEGER) AS day_gap
    FROM (
        SELECT * FROM ledger WHERE op_date IS NOT NULL AND NOT is_opening
        QUALIFY row_number() OVER (PARTITION BY account_id, op_date ORDER BY seq DESC) = 1
    )
)"""
)

# Reference shape of the classification: daily transfer sums right-joined to
# the closing rows, the previous day taken in newest-first order.
NORMALIZE_MOVEMENTS_SQL = f"WITH {MOVEMENTS_CTES} SELECT * FROM movements"

BUILD_LEDGER_SQL = f"WITH {LEDGER_CTES} SELECT * FROM ledger"

DAILY_CLOSING_SQL = f"WITH {LEDGER_CTES} SELECT * FROM closing"

TRANSFERS_ON_POSITIVE_BALANCE_SQL = f"""WITH {LEDGER_CTES},
transfers AS (
    SELECT account_id, seq, op_date, value_date, description, amount, credit_limit, balance, utilization,
           CASE WHEN dayofweek(op_date) BETWEEN 2 AND 5 THEN op_date - 1 ELSE op_date - 3 END AS lookback_date
    FROM ledger WHERE description = 'Bonifico a Vs Favore' AND op_date IS NOT NULL AND NOT is_opening
)
SELECT t.*, c.value_date AS lookback_value_date, c.description AS lookback_description,
       c.amount AS lookback_amount, c.credit_limit AS lookback_credit_limit, c.balance AS lookback_balance,
       c.utilization AS lookback_utilization, c.day_gap AS lookback_day_gap
FROM transfers t JOIN closing c ON c.account_id = t.account_id AND c.op_date = t.lookback_date
WHERE c.balance > 0"""

RECONCILE_PAYMENTS_SQL = f"""WITH {LEDGER_CTES},
period AS (SELECT * FROM ledger WHERE value_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
inv AS (
    SELECT account_id, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS s
    FROM period WHERE description = 'Pagamenti diversi' GROUP BY account_id
),
trf AS (
    SELECT account_id, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS s
    FROM period WHERE description = 'Bonifico a Vs Favore' GROUP BY account_id
),
both_sides AS (
    SELECT coalesce(i.account_id, t.account_id) AS account_id,
           CAST(CASE WHEN i.account_id IS NULL THEN 0 ELSE i.s END AS DECIMAL(18,2)) AS invoices_paid,
           CAST(CASE WHEN t.account_id IS NULL THEN 0 ELSE t.s END AS DECIMAL(18,2)) AS transfer_total
    FROM inv i FULL JOIN trf t USING (account_id)
)
SELECT account_id, invoices_paid, transfer_total,
       CAST(invoices_paid + transfer_total AS DECIMAL(18,2)) AS difference,
       invoices_paid + transfer_total < 0 AS is_correct,
       CAST(CASE WHEN NOT (invoices_paid + transfer_total < 0) THEN abs(invoices_paid + transfer_total) END
            AS DECIMAL(18,2)) AS excess
FROM both_sides"""

CALENDAR_DAILY_BALANCE_SQL = f"""WITH {LEDGER_CTES},
firsts AS (SELECT account_id, min(op_date) AS first_day FROM closing GROUP BY account_id),
days AS (
    SELECT account_id, CAST(unnest(generate_series(first_day, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM firsts WHERE first_day <= DATE '2025-12-31'
)
SELECT d.account_id, d.day, c.balance, c.credit_limit, c.utilization, c.op_date = d.day AS active
FROM days d ASOF JOIN closing c ON c.account_id = d.account_id AND c.op_date <= d.day"""

LATE_BOOKED_MOVEMENTS_SQL = f"""WITH {MOVEMENTS_CTES},
prior AS (
    SELECT account_id, seq, op_date,
           max(op_date) OVER (PARTITION BY account_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_op_date
    FROM movements WHERE op_date IS NOT NULL
)
SELECT account_id, seq, op_date, prior_max_op_date, CAST(prior_max_op_date - op_date AS INTEGER) AS days_late
FROM prior WHERE op_date < prior_max_op_date"""

STATEMENT_FILE_AUDIT_SQL = """WITH
reg AS (
    SELECT file_name, count(*) AS receipts, max(account_id) AS account_id,
           arg_max(declared_rows, received_at) FILTER (WHERE declared_rows IS NOT NULL) AS declared_rows
    FROM statement_files GROUP BY file_name
),
lin AS (
    SELECT file_name, count(DISTINCT seq) AS loaded_movements, max(account_id) AS account_id
    FROM statement_lines GROUP BY file_name
)
SELECT coalesce(r.file_name, l.file_name) AS file_name, coalesce(r.account_id, l.account_id) AS account_id,
       coalesce(r.receipts, 0) AS receipts, r.declared_rows, coalesce(l.loaded_movements, 0) AS loaded_movements,
       CASE WHEN r.file_name IS NULL THEN 'unlisted' WHEN l.file_name IS NULL THEN 'not_loaded'
            WHEN r.declared_rows IS NULL THEN 'unknown' WHEN l.loaded_movements < r.declared_rows THEN 'short'
            WHEN l.loaded_movements > r.declared_rows THEN 'extra' ELSE 'ok' END AS status,
       coalesce(r.receipts, 0) > 1 AS resent
FROM reg r FULL JOIN lin l ON r.file_name = l.file_name"""

REVIEW_PERIOD_VALIDATION_SQL = """WITH
flagged AS (
    SELECT *, period_end IS NULL OR period_start > period_end AS invalid FROM review_periods
),
ranked AS (
    SELECT review_id,
           row_number() OVER (PARTITION BY account_id, period_start, period_end
                              ORDER BY requested_at, review_id) AS n
    FROM flagged WHERE NOT invalid
)
SELECT f.review_id, f.account_id,
       CASE WHEN f.invalid THEN 'invalid_period'
            WHEN r.n > 1 THEN 'repeat'
            WHEN f.account_id NOT IN (SELECT account_id FROM credit_lines) THEN 'no_credit_line'
            ELSE 'ok' END AS status
FROM flagged f LEFT JOIN ranked r USING (review_id)"""

PAYMENT_RECONCILIATION_REPORT_SQL = f"""WITH {LEDGER_CTES},
reviews AS (
    SELECT review_id, account_id, period_start, period_end FROM review_periods
    WHERE period_end IS NOT NULL AND period_start <= period_end
),
sides AS (
    SELECT r.review_id, r.account_id, r.period_start, r.period_end,
           count(*) FILTER (WHERE l.description = 'Pagamenti diversi') AS inv_n,
           count(l.amount) FILTER (WHERE l.description = 'Pagamenti diversi') AS inv_nn,
           sum(l.amount) FILTER (WHERE l.description = 'Pagamenti diversi') AS inv_s,
           count(*) FILTER (WHERE l.description = 'Bonifico a Vs Favore') AS trf_n,
           count(l.amount) FILTER (WHERE l.description = 'Bonifico a Vs Favore') AS trf_nn,
           sum(l.amount) FILTER (WHERE l.description = 'Bonifico a Vs Favore') AS trf_s
    FROM reviews r JOIN ledger l ON l.account_id = r.account_id
     AND l.value_date BETWEEN r.period_start AND r.period_end
     AND l.description IN ('Pagamenti diversi', 'Bonifico a Vs Favore')
    GROUP BY ALL
),
totals AS (
    SELECT review_id, account_id, period_start, period_end,
           CAST(CASE WHEN inv_n = 0 THEN 0 WHEN inv_n = inv_nn THEN inv_s END AS DECIMAL(18,2)) AS invoices_paid,
           CAST(CASE WHEN trf_n = 0 THEN 0 WHEN trf_n = trf_nn THEN trf_s END AS DECIMAL(18,2)) AS transfer_total
    FROM sides
),
verdicts AS (
    SELECT *, CAST(invoices_paid + transfer_total AS DECIMAL(18,2)) AS difference,
           invoices_paid + transfer_total < 0 AS is_correct
    FROM totals
)
SELECT review_id, account_id, period_start, period_end, invoices_paid, transfer_total, difference, is_correct,
       CAST(CASE WHEN NOT is_correct THEN abs(difference) END AS DECIMAL(18,2)) AS excess,
       CASE WHEN is_correct THEN 'gestione corretta'
            WHEN NOT is_correct THEN 'i bonifici sono superiori di ' || CAST(abs(difference) AS VARCHAR)
                 || ' rispetto all''importo necessario per coprire le fatture pagate' END AS verdict,
       CASE WHEN invoices_paid IS NOT NULL AND transfer_total IS NOT NULL THEN
            'Nel periodo dal ' || strftime(period_start, '%Y-%m-%d') || ' al ' || strftime(period_end, '%Y-%m-%d')
            || ' sono stati pagati ' || CAST(abs(invoices_paid) AS VARCHAR)
            || ' € di fatture su nuovo e sono stati effettuati bonifici di reintegro per '
            || CAST(transfer_total AS VARCHAR) || ' €' END AS summary
FROM verdicts"""

DUPLICATE_MOVEMENT_REPORT_SQL = """SELECT account_id, seq, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (data_operazione, data_valuta, descrizione, importo, divisa)) > 1 AS conflicting
FROM statement_lines GROUP BY account_id, seq HAVING count(*) > 1"""

# calendar days expanded, then islands of consecutive over-limit days
OVER_LIMIT_EPISODES_SQL = f"""WITH {LEDGER_CTES},
spans AS (
    SELECT account_id, op_date, utilization,
           coalesce(lead(op_date) OVER (PARTITION BY account_id ORDER BY op_date) - 1, DATE '2025-12-31') AS until
    FROM closing WHERE op_date <= DATE '2025-12-31'
),
days AS (
    SELECT account_id, op_date, utilization,
           CAST(unnest(generate_series(CAST(op_date AS TIMESTAMP), CAST(until AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans
),
over AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS island
    FROM days WHERE utilization > 1
)
SELECT account_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days,
       count(*) FILTER (WHERE day = op_date) AS active_days, max(utilization) AS peak_utilization
FROM over GROUP BY account_id, island"""

DEALER_GROUP_DAILY_EXPOSURE_SQL = f"""WITH cal AS ({CALENDAR_DAILY_BALANCE_SQL}),
g AS (
    SELECT a.dealer_code, c.day, count(*) AS accounts,
           CAST(coalesce(sum(-c.balance) FILTER (WHERE c.balance < 0), 0) AS DECIMAL(18,2)) AS drawn,
           CAST(coalesce(sum(c.balance) FILTER (WHERE c.balance > 0), 0) AS DECIMAL(18,2)) AS in_credit,
           CAST(coalesce(sum(c.credit_limit), 0) AS DECIMAL(18,2)) AS limits,
           count(*) FILTER (WHERE c.balance IS NULL) AS unknown_balances
    FROM cal c JOIN credit_lines a ON a.account_id = c.account_id
    GROUP BY a.dealer_code, c.day
)
SELECT *, CASE WHEN drawn = 0 THEN 0.0 WHEN limits = 0 THEN 'inf'::DOUBLE
               ELSE CAST(drawn AS DOUBLE) / CAST(limits AS DOUBLE) END AS utilization
FROM g"""
