"""Reference SQL (DuckDB dialect) for what the streaming jobs maintain once the stream has ended.

After the whole stream, each maintained table equals one plain pass over the
whole input; these queries state that pass over the tables registered as
views under their own names.
"""

from __future__ import annotations

from revline.operators.reference_sql import TRANSFERS_ON_POSITIVE_BALANCE_SQL, _dmy

POSITIVE_BALANCE_ALERTS_SQL = f"""SELECT account_id, seq, op_date, amount, lookback_date, lookback_balance
FROM ({TRANSFERS_ON_POSITIVE_BALANCE_SQL})"""

LATE_LINES_SQL = f"""WITH
dated AS (
    SELECT DISTINCT account_id, seq, file_name, loaded_at, {_dmy('data_operazione')} AS op_date
    FROM statement_lines
),
readable AS (SELECT * FROM dated WHERE op_date IS NOT NULL AND loaded_at IS NOT NULL),
loads AS (SELECT loaded_at, max(op_date) AS latest FROM readable GROUP BY loaded_at),
marks AS (
    SELECT loaded_at,
           max(latest) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_date
    FROM loads
)
SELECT r.account_id, r.seq, r.file_name, r.loaded_at, r.op_date, m.watermark_date
FROM readable r JOIN marks m USING (loaded_at)
WHERE r.op_date < m.watermark_date - INTERVAL 7 DAY"""
