"""Data-quality reports on the raw statement feed and the request register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.config import KNOWN_TYPES, MONEY, SCAN_SHIFT
from revline.functions.dates import month_start
from revline.functions.money import cents, strict_sum
from revline.operators.movements import RAW_FIELDS, chosen_copies, normalize_movements, parse_copies
from revline.operators.scan import prefix_scan


def statement_file_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every file named by the register or by the lines, checked against its declared rows.

    ``status`` is the first of: ``unlisted`` (no register row), ``not_loaded``
    (no lines), ``unknown`` (no declared row count), ``short``, ``extra``, ``ok``.
    """
    register = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.max("account_id").alias("_reg_account"),
        # latest receipt that states a row count: NULL ordering values are skipped
        F.max_by("declared_rows", F.when(F.col("declared_rows").isNotNull(), F.col("received_at"))).alias(
            "declared_rows"
        ),
    )
    loaded = (
        lines.select("file_name", "account_id", "seq")
        .groupBy("file_name")
        .agg(F.countDistinct("seq").alias("loaded_movements"), F.max("account_id").alias("_line_account"))
    )
    both = register.join(loaded, "file_name", "full")
    receipts = F.coalesce(F.col("receipts"), F.lit(0))
    loaded_n = F.coalesce(F.col("loaded_movements"), F.lit(0))
    status = (
        F.when(F.col("receipts").isNull(), "unlisted")
        .when(F.col("loaded_movements").isNull(), "not_loaded")
        .when(F.col("declared_rows").isNull(), "unknown")
        .when(loaded_n < F.col("declared_rows"), "short")
        .when(loaded_n > F.col("declared_rows"), "extra")
        .otherwise("ok")
    )
    return both.select(
        "file_name",
        F.coalesce("_reg_account", "_line_account").alias("account_id"),
        receipts.cast("bigint").alias("receipts"),
        "declared_rows",
        loaded_n.cast("bigint").alias("loaded_movements"),
        status.alias("status"),
        (receipts > 1).alias("resent"),
    )


def duplicate_movement_report(lines: DataFrame) -> DataFrame:
    """Movements present in more than one line: copies, files, load span and conflicts.

    ``conflicting`` compares the five statement columns NULL-safely through
    the min and max of their struct, so the aggregate stays partial (map-side).
    """
    fields = F.struct(*RAW_FIELDS)
    per_key = lines.groupBy("account_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_name").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min(fields).alias("_lo"),
        F.max(fields).alias("_hi"),
    )
    return per_key.filter(F.col("copies") > 1).select(
        "account_id",
        "seq",
        "copies",
        "files",
        "first_loaded_at",
        "last_loaded_at",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def unparseable_dates_quarantine(lines: DataFrame) -> DataFrame:
    """Chosen copies whose booking or value date text cannot be read as a date."""
    typed = parse_copies(chosen_copies(lines))
    bad_op = F.col("op_date").isNull()
    bad_value = F.col("value_date").isNull()
    reason = F.when(bad_op & bad_value, "both").when(bad_op, "op_date").otherwise("value_date")
    return typed.filter(bad_op | bad_value).select(
        "account_id", "seq", "file_name", "loaded_at", "data_operazione", "data_valuta", reason.alias("reason")
    )


def unknown_movement_types(movements: DataFrame) -> DataFrame:
    """Type texts outside the recognised vocabulary (exact match; NULL is one group)."""
    known = F.col("description").isin(*KNOWN_TYPES)
    return (
        movements.filter(~known | F.col("description").isNull())
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("movements"), F.countDistinct("account_id").alias("accounts"))
    )


def non_euro_movements(lines: DataFrame) -> DataFrame:
    """Per account and currency text other than exactly ``EUR``: movements and their amount."""
    copies = chosen_copies(lines)
    odd = copies.filter(F.col("divisa").isNull() | (F.col("divisa") != "EUR"))
    return odd.groupBy("account_id", "divisa").agg(
        F.count(F.lit(1)).alias("movements"), F.sum(cents(F.col("importo"))).cast(MONEY).alias("amount")
    )


def orphan_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with statement lines but no credit line: their balances cannot be computed.

    Only lines of such accounts are de-duplicated.
    """
    orphans = lines.join(accounts.select("account_id"), "account_id", "left_anti").select(lines.columns)
    raw = orphans.groupBy("account_id").agg(F.count(F.lit(1)).alias("lines"))
    typed = normalize_movements(orphans).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.min("op_date").alias("first_op_date"),
        F.max("op_date").alias("last_op_date"),
    )
    return raw.join(typed, "account_id").select("account_id", "lines", "movements", "first_op_date", "last_op_date")


def idle_credit_lines(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Credit lines without any statement line."""
    active = lines.select("account_id").distinct()
    return accounts.join(active, "account_id", "left_anti").select(
        "account_id", "dealer_code", "area", "credit_limit", "opening_balance"
    )


def late_file_arrivals(files: DataFrame, grace_days: int = 10) -> DataFrame:
    """Statement files received more than ``grace_days`` after their month ended."""
    late = F.datediff(F.to_date("received_at"), F.last_day("period_month"))
    return files.filter(late > grace_days).select(
        "file_name", "received_at", "account_id", "period_month", late.cast("int").alias("days_late")
    )


def review_period_validation(reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """Status of every review request: ``invalid_period``, ``repeat``, ``no_credit_line`` or ``ok``.

    A repeat is a valid request whose account and period an earlier valid
    request (by ``requested_at``, then ``review_id``) already asked for. The
    earliest request per period is found by a partial aggregate and joined
    back, so a period asked for very many times is never sorted in one task.
    """
    invalid = F.col("period_end").isNull() | (F.col("period_start") > F.col("period_end"))
    period = ["account_id", "period_start", "period_end"]
    first = (
        reviews.filter(~invalid)
        .groupBy(*period)
        .agg(F.min(F.struct("requested_at", "review_id")).getField("review_id").alias("_first_id"))
    )
    known = accounts.select("account_id", F.lit(True).alias("_known"))
    rows = reviews.join(first, period, "left").join(known, "account_id", "left")
    status = (
        F.when(invalid, "invalid_period")
        .when(F.col("review_id") != F.col("_first_id"), "repeat")
        .when(F.col("_known").isNull(), "no_credit_line")
        .otherwise("ok")
    )
    return rows.select("review_id", "account_id", status.alias("status"))


def late_booked_movements(movements: DataFrame, shift: int = SCAN_SHIFT) -> DataFrame:
    """Movements booked earlier than the latest booking date among lower seq of the account.

    The running maximum uses the blocked prefix scan, so a large account is
    spread over many tasks.
    """
    dated = movements.filter(F.col("op_date").isNotNull()).select("account_id", "seq", "op_date")
    scanned = prefix_scan(
        dated,
        key="account_id",
        order="seq",
        measures=[("prior_max_op_date", F.col("op_date"), "max")],
        shift=shift,
    )
    late = scanned.filter(F.col("op_date") < F.col("prior_max_op_date"))
    return late.select(
        "account_id",
        "seq",
        "op_date",
        "prior_max_op_date",
        F.datediff("prior_max_op_date", "op_date").cast("int").alias("days_late"),
    )


def value_date_lag_profile(movements: DataFrame) -> DataFrame:
    """Movements per exact type and value-date lag in days (may be negative)."""
    dated = movements.filter(F.col("op_date").isNotNull() & F.col("value_date").isNotNull())
    return dated.groupBy("description", F.datediff("value_date", "op_date").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("movements")
    )


def movement_type_monthly_totals(movements: DataFrame) -> DataFrame:
    """Monthly count and signed total of each exact type per account (NULL month is a group)."""
    return movements.groupBy("account_id", month_start(F.col("op_date")).alias("month"), "description").agg(
        F.count(F.lit(1)).alias("movements"), strict_sum(F.col("amount")).alias("total")
    )


def ledger_balance_check(movements: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per credit-line account with movements: does the last balance equal opening plus all amounts?"""
    sums = movements.groupBy("account_id").agg(strict_sum(F.col("amount")).alias("amount_sum"))
    final = (
        ledger.filter(~F.col("is_opening"))
        .groupBy("account_id")
        .agg(F.max_by("balance", "seq").alias("final_balance"))
    )
    rows = accounts.select("account_id", "opening_balance").join(sums, "account_id").join(final, "account_id")
    expected = (F.col("opening_balance") + F.col("amount_sum")).cast(MONEY)
    return rows.select(
        "account_id",
        "opening_balance",
        "amount_sum",
        "final_balance",
        expected.alias("expected"),
        (F.col("final_balance") == expected).alias("consistent"),
    )
