"""The ledger: opening row, running balance, limit in force and utilisation.

``build_ledger`` is the fused plan every analysis starts from; the other
functions are its steps, usable on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.config import MONEY, SCAN_SHIFT
from revline.operators.scan import prefix_scan
from revline.schema import LEDGER_COLUMNS

_ACCOUNT_TERMS = ["account_id", "credit_limit", "opening_balance", "limit_effective_date", "previous_limit"]


def limit_in_force(op_date: Column, credit_limit: Column, effective: Column, previous: Column) -> Column:
    """Current limit from ``effective`` on, the previous one before; one change per account.

    With no change (``effective`` NULL) the current limit always applies. With a
    change and an unknown booking date the limit is unknown.
    """
    return (
        F.when(effective.isNull(), credit_limit)
        .when(op_date.isNull(), F.lit(None).cast(MONEY))
        .when(op_date >= effective, credit_limit)
        .otherwise(previous)
    )


def utilization_of(balance: Column, credit_limit: Column) -> Column:
    """Drawn share of the limit: 0 when not drawn, ``-balance / limit`` otherwise.

    Neither rounded nor capped at 1; a zero limit gives +Infinity instead of a
    division error; NULL when the balance, or the limit of a drawn balance, is unknown.
    """
    return (
        F.when(balance.isNull(), F.lit(None).cast("double"))
        .when(balance >= 0, F.lit(0.0))
        .when(credit_limit.isNull(), F.lit(None).cast("double"))
        .when(credit_limit == 0, F.lit(float("inf")))
        .otherwise((-balance).cast("double") / credit_limit.cast("double"))
    )


def attach_credit_limit(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every movement with its account's current ``credit_limit`` (NULL without a credit line)."""
    return movements.join(accounts.select("account_id", "credit_limit"), "account_id", "left")


def effective_limit(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """``account_id, seq, op_date, credit_limit``: the limit in force on each booking date."""
    terms = accounts.select("account_id", "credit_limit", "limit_effective_date", "previous_limit")
    return movements.join(terms, "account_id", "left").select(
        "account_id",
        "seq",
        "op_date",
        limit_in_force(
            F.col("op_date"), F.col("credit_limit"), F.col("limit_effective_date"), F.col("previous_limit")
        ).alias("credit_limit"),
    )


def opening_rows(accounts: DataFrame) -> DataFrame:
    """One synthetic oldest row per account carrying its opening balance (NULL when unknown)."""
    return accounts.select(
        "account_id",
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(True).alias("is_opening"),
        F.lit(None).cast("date").alias("op_date"),
        F.lit(None).cast("date").alias("value_date"),
        F.lit(None).cast("string").alias("description"),
        F.col("opening_balance").cast(MONEY).alias("amount"),
    )


def add_opening_balance(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Movements (``is_opening`` false) plus one opening row per credit-line account."""
    rows = movements.select(
        "account_id", "seq", F.lit(False).alias("is_opening"), "op_date", "value_date", "description", "amount"
    )
    return rows.unionByName(opening_rows(accounts))


def _scan_balances(movements: DataFrame, seeds: DataFrame, shift: int) -> DataFrame:
    """Balance after each movement, from per-account ``seeds`` (``opening_balance``, ...).

    NULL when the account has no seed row, its opening balance is NULL, or any
    amount up to and including the movement is NULL.
    """
    seeded = seeds.withColumn("_seeded", F.lit(True))
    scanned = prefix_scan(
        movements,
        key="account_id",
        order="seq",
        measures=[
            ("_sum_before", F.col("amount"), "sum"),
            ("_nulls_before", F.when(F.col("amount").isNull(), 1).otherwise(0), "sum"),
        ],
        carry=seeded,
        shift=shift,
    )
    complete = (
        F.col("_seeded").isNotNull()
        & F.col("opening_balance").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("_nulls_before") == 0)
    )
    balance = F.when(complete, F.col("opening_balance") + F.col("_sum_before") + F.col("amount"))
    return scanned.withColumn("balance", balance.cast(MONEY)).drop("_sum_before", "_nulls_before", "_seeded")


def running_balance(with_opening: DataFrame, shift: int = SCAN_SHIFT) -> DataFrame:
    """Rows of ``add_opening_balance`` plus ``balance``, in seq order (dates play no part)."""
    opening = with_opening.filter(F.col("is_opening"))
    seeds = opening.select("account_id", F.col("amount").alias("opening_balance"))
    moves = with_opening.filter(~F.col("is_opening"))
    balances = _scan_balances(moves, seeds, shift).drop("opening_balance")
    return balances.unionByName(opening.withColumn("balance", F.col("amount")))


def utilization(ledger: DataFrame) -> DataFrame:
    """``account_id, seq, balance, credit_limit, utilization`` of every ledger row."""
    return ledger.select("account_id", "seq", "balance", "credit_limit", "utilization")


def build_ledger(movements: DataFrame, accounts: DataFrame, shift: int = SCAN_SHIFT) -> DataFrame:
    """The ledger of every account: typed movements plus one opening row each.

    Columns ``account_id, seq, is_opening, op_date, value_date, description,
    amount, credit_limit, balance, utilization``. ``balance`` is the opening
    balance plus the amounts up to the movement in seq order (see
    ``_scan_balances`` for NULLs); ``credit_limit`` is the limit in force on
    the booking date; movements of accounts without a credit line are kept
    with limit, balance and utilisation NULL. ``accounts`` must be unique on
    ``account_id``.

    Plan: the account terms ride on the small super-block table of the prefix
    scan, so the movements are shuffled once, on ``(account_id, block)``.
    """
    terms = accounts.select(*_ACCOUNT_TERMS)
    scanned = _scan_balances(movements, terms, shift)
    moves = scanned.select(
        "account_id",
        "seq",
        F.lit(False).alias("is_opening"),
        "op_date",
        "value_date",
        "description",
        "amount",
        limit_in_force(
            F.col("op_date"), F.col("credit_limit"), F.col("limit_effective_date"), F.col("previous_limit")
        ).alias("credit_limit"),
        "balance",
    )
    opening = opening_rows(terms).withColumns(
        {"credit_limit": F.lit(None).cast(MONEY), "balance": F.col("amount")}
    )
    ledger = moves.unionByName(opening)
    return ledger.withColumn("utilization", utilization_of(F.col("balance"), F.col("credit_limit"))).select(
        *LEDGER_COLUMNS
    )
