"""The tables of one data folder and the frames every analysis derives from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revline.config import SCAN_SHIFT
from revline.operators.classify import classify_transfers
from revline.operators.daily import daily_closing
from revline.operators.ledger import build_ledger
from revline.operators.movements import dealt_by_movement, normalize_movements
from revline.sources.tables import read_table


@dataclass
class Inputs:
    """Lazily derived frames over one folder of statement tables.

    Each property is built once per instance, so a job combining several
    analyses shares their plans.
    """

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    shift: int = SCAN_SHIFT

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.fmt)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("statement_lines")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("credit_lines")

    @cached_property
    def files(self) -> DataFrame:
        return self.table("statement_files")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("review_periods")

    @cached_property
    def movements(self) -> DataFrame:
        return normalize_movements(dealt_by_movement(self.lines))

    @cached_property
    def ledger(self) -> DataFrame:
        return build_ledger(self.movements, self.accounts, self.shift)

    @cached_property
    def closing(self) -> DataFrame:
        return daily_closing(self.ledger)

    @cached_property
    def classified(self) -> DataFrame:
        return classify_transfers(self.ledger)


def load_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet", shift: int = SCAN_SHIFT) -> Inputs:
    """Open the statement tables found in ``data_dir``."""
    return Inputs(spark, data_dir, fmt, shift)
