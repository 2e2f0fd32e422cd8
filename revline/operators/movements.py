"""From raw statement lines to one typed movement per (account_id, seq)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions.dates import parse_day_month_year
from revline.functions.money import cents

RAW_FIELDS = ["data_operazione", "data_valuta", "descrizione", "importo", "divisa"]
TYPED_FIELDS = ["op_date", "value_date", "description", "amount"]
#: Lines that one task sorts to find the copies of a movement.
TASK_LINES = 1_000_000


def chosen_copies(lines: DataFrame) -> DataFrame:
    """One raw line per (account_id, seq): the copy loaded last, then the greatest file name.

    A movement near a month end is exported again in the next month's file,
    files are sometimes sent and loaded twice, and some rows are exact copies.
    ``max`` over a struct led by ``(loaded_at, file_name)`` picks the copy in a
    single hash aggregate whose partial (map-side) step already collapses the
    copies, so even a movement with a huge number of copies never gathers them
    in one task.
    """
    pick = F.max(F.struct("loaded_at", "file_name", *RAW_FIELDS)).alias("_copy")
    return lines.groupBy("account_id", "seq").agg(pick).select(
        "account_id", "seq", *[F.col(f"_copy.{c}").alias(c) for c in ["loaded_at", "file_name", *RAW_FIELDS]]
    )


def parse_copies(copies: DataFrame) -> DataFrame:
    """Add the typed columns (op_date, value_date, description, amount) to raw copies."""
    return copies.withColumns(
        {
            "op_date": parse_day_month_year(F.col("data_operazione")),
            "value_date": parse_day_month_year(F.col("data_valuta")),
            "description": F.col("descrizione"),
            "amount": cents(F.col("importo")),
        }
    )


def typed_copies(lines: DataFrame) -> DataFrame:
    """The copies ``chosen_copies`` takes, as typed columns with ``loaded_at`` and ``file_name``.

    Lines are parsed first: typed values take less room than texts when copies are brought together.
    """
    pick = F.max(F.struct("loaded_at", "file_name", *TYPED_FIELDS)).alias("_copy")
    return parse_copies(lines).groupBy("account_id", "seq").agg(pick).select(
        "account_id", "seq", *[F.col(f"_copy.{c}").alias(c) for c in [*TYPED_FIELDS, "loaded_at", "file_name"]]
    )


def dealt_by_movement(lines: DataFrame, task_lines: int = TASK_LINES) -> DataFrame:
    """``lines`` in tasks of about ``task_lines``, copies together, if the session's shuffle partitions would be larger.

    A task that finds the copies of movements then needs no more memory for a larger table.
    """
    tasks = lines.count() // task_lines
    few = tasks <= int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines if few else lines.repartition(tasks, "account_id", "seq")


def normalize_movements(lines: DataFrame) -> DataFrame:
    """Typed movements: ``account_id, seq, op_date, value_date, description, amount``.

    Dates are read day first (see ``parse_day_month_year``); bad text gives
    NULL and the row is kept. The type text is kept exactly as stored. The
    amount is rounded half away from zero to cents. The currency is dropped:
    amounts in other currencies are added to the balance as they are.
    """
    return typed_copies(lines).select("account_id", "seq", *TYPED_FIELDS)


def movement_versions(lines: DataFrame) -> DataFrame:
    """Every version a movement has had: typed columns, ``loaded_at``, and ``replaced_at`` (NULL: it still holds).

    Copies loaded at one time count as one version, the one ``chosen_copies``
    takes. The window sees one row per load of a single movement.
    """
    pick = F.max(F.struct("file_name", *RAW_FIELDS)).alias("_copy")
    loads = lines.groupBy("account_id", "seq", "loaded_at").agg(pick)
    following = F.lead("loaded_at").over(Window.partitionBy("account_id", "seq").orderBy("loaded_at"))
    loads = loads.select("account_id", "seq", "loaded_at", "_copy.*", following.alias("replaced_at"))
    return parse_copies(loads).select(
        "account_id", "seq", "op_date", "value_date", "description", "amount", "loaded_at", "replaced_at"
    )
