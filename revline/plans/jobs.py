"""One job per analysis: ``job(spark, data_dir) -> DataFrame`` over a folder of tables.

``data_dir`` holds ``statement_lines``, ``credit_lines``, ``statement_files``
and ``review_periods`` as Parquet. Period parameters default to the values the
analysts use for the quarterly review; every job accepts its own.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.config import CALENDAR_END, CALENDAR_START, DEFAULT_THRESHOLD
from revline.operators import approx, audit, classify, daily, ledger, misspelt, quality, reconcile
from revline.operators.coverage import invoices_and_topups
from revline.operators.dealer_groups import dealer_name_groups as groups_of
from revline.operators.interest import interest_charge_check as interest_check_of
from revline.operators.invoice_sets import exact_invoice_sets as exact_sets_of
from revline.operators.least_topups import smallest_topups_needed as least_topups
from revline.operators.movements import movement_versions
from revline.operators.regimes import utilization_regimes as regimes_of
from revline.operators.segments import account_measures
from revline.operators.segments import account_segments as segments_of
from revline.plans import ingest, reports
from revline.plans.inputs import load_inputs
from revline.session import run_dir, stored

QUARTER = (dt.date(2024, 4, 1), dt.date(2024, 6, 30))
CHART_PERIOD = (dt.date(2024, 3, 1), dt.date(2024, 6, 30))
NEXT_QUARTER = dt.date(2025, 10, 1)
WHOLE_SPAN = (CALENDAR_START, CALENDAR_END)


def normalize_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_inputs(spark, data_dir).movements


def attach_credit_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return ledger.attach_credit_limit(i.movements, i.accounts)


def add_opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return ledger.add_opening_balance(i.movements, i.accounts)


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return ledger.running_balance(ledger.add_opening_balance(i.movements, i.accounts), i.shift)


def effective_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return ledger.effective_limit(i.movements, i.accounts)


def utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.utilization(load_inputs(spark, data_dir).ledger)


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as a table below the shared folder and return the stored rows."""
    return reports.store_ledger(load_inputs(spark, data_dir), run_dir(spark, "ledger"))


def filter_value_period(spark: SparkSession, data_dir: str, period: tuple[dt.date, dt.date] = QUARTER) -> DataFrame:
    return reconcile.filter_value_period(load_inputs(spark, data_dir).ledger, *period)


def period_totals(spark: SparkSession, data_dir: str, period: tuple[dt.date, dt.date] = QUARTER) -> DataFrame:
    return reconcile.period_totals(load_inputs(spark, data_dir).movements, *period)


def reconcile_payments(spark: SparkSession, data_dir: str, period: tuple[dt.date, dt.date] = QUARTER) -> DataFrame:
    return reconcile.reconcile_payments(load_inputs(spark, data_dir).movements, *period)


def reconciliation_commentary(
    spark: SparkSession, data_dir: str, period: tuple[dt.date, dt.date] = QUARTER
) -> DataFrame:
    reconciled = reconcile.reconcile_payments(load_inputs(spark, data_dir).movements, *period)
    return reconcile.reconciliation_commentary(reconciled, *period)


def payment_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every review; the report and the rejected reviews are stored as tables."""
    i = load_inputs(spark, data_dir)
    return reports.payment_reconciliation(i, run_dir(spark, "payment_reconciliation"))


def review_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """All analyses of each requested account and period; the dossier and the rejected reviews are stored as tables."""
    return reports.review_dossier(load_inputs(spark, data_dir), run_dir(spark, "review_dossier"))


def restated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose reconciliation has changed since they were requested."""
    i = load_inputs(spark, data_dir)
    return reconcile.restated_reviews(movement_versions(i.lines), i.reviews)


def limit_breach_forecast(spark: SparkSession, data_dir: str, start: dt.date = NEXT_QUARTER) -> DataFrame:
    """How likely every account is to exceed its credit limit in the quarter from ``start`` on."""
    return reports.limit_breach_forecast(load_inputs(spark, data_dir), run_dir(spark, "breach_forecast"), start)


def invoice_topup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each invoice stayed on the credit line before top-ups repaid it, and what is still open."""
    return reports.invoice_topup_coverage(load_inputs(spark, data_dir), run_dir(spark, "invoice_coverage"))


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.monthly_reconciliation(load_inputs(spark, data_dir).movements)


def reconciliation_summary_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return reconcile.reconciliation_summary_by_area(reconcile.monthly_reconciliation(i.movements), i.accounts)


def excess_transfer_top_accounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    reconciled = reconcile.reconcile_payments(load_inputs(spark, data_dir).movements, *WHOLE_SPAN)
    return reconcile.excess_transfer_top_accounts(reconciled, k)


def daily_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_inputs(spark, data_dir).closing


def balance_series(spark: SparkSession, data_dir: str, period: tuple[dt.date, dt.date] = CHART_PERIOD) -> DataFrame:
    return daily.balance_series(load_inputs(spark, data_dir).closing, *period)


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.latest_position(load_inputs(spark, data_dir).closing)


def over_limit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.over_limit_days(load_inputs(spark, data_dir).closing)


def over_limit_episodes(spark: SparkSession, data_dir: str, end: dt.date = CALENDAR_END) -> DataFrame:
    """How long each account stayed drawn beyond its limit, run by run, and how far."""
    return daily.over_limit_episodes(load_inputs(spark, data_dir).closing, end)


def calendar_daily_balance(spark: SparkSession, data_dir: str, end: dt.date = CALENDAR_END) -> DataFrame:
    return daily.calendar_daily_balance(load_inputs(spark, data_dir).closing, end)


def daily_portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = daily.calendar_daily_balance(load_inputs(spark, data_dir).closing, CALENDAR_END)
    return daily.daily_portfolio_exposure(calendar, *WHOLE_SPAN)


def dealer_group_daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn amount, credit balances and limits of every dealer group on every calendar day."""
    i = load_inputs(spark, data_dir)
    return daily.dealer_group_daily_exposure(i.closing, i.accounts, CALENDAR_END)


def average_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = daily.calendar_daily_balance(load_inputs(spark, data_dir).closing, CALENDAR_END)
    return daily.average_daily_utilization(calendar)


def monthly_utilization_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.monthly_utilization_profile(load_inputs(spark, data_dir).closing)


def limit_change_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return daily.limit_change_utilization(i.closing, i.accounts)


def lookback_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.lookback_date(load_inputs(spark, data_dir).movements)


def transfers_on_positive_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return audit.transfers_on_positive_balance(i.ledger, i.closing)


def audit_class_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both judgements are derived from one stored ledger."""
    ledger = reports.store_ledger(load_inputs(spark, data_dir), run_dir(spark, "ledger"))
    audited = audit.transfers_on_positive_balance(ledger, daily.daily_closing(ledger))
    return audit.audit_class_disagreement(audited, classify.classify_transfers(ledger))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.daily_totals(load_inputs(spark, data_dir).movements)


def daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.daily_position(load_inputs(spark, data_dir).ledger)


def previous_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.previous_closing(load_inputs(spark, data_dir).ledger)


def daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.daily_flows(load_inputs(spark, data_dir).movements)


def classify_transfers(spark: SparkSession, data_dir: str, threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    return classify.classify_transfers(load_inputs(spark, data_dir).ledger, threshold)


def classification_with_flows(
    spark: SparkSession, data_dir: str, threshold: Decimal = DEFAULT_THRESHOLD
) -> DataFrame:
    return classify.classification_with_flows(load_inputs(spark, data_dir).ledger, threshold)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.category_counts(load_inputs(spark, data_dir).classified)


def category_counts_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.category_counts(load_inputs(spark, data_dir).classified, by=())


def category_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return classify.category_counts_by_area(i.classified, i.accounts)


def classified_transfers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classified_transfers_by_month(load_inputs(spark, data_dir).classified)


def transfer_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which class follows which from one top-up day to the next, per account."""
    return classify.transfer_class_transitions(load_inputs(spark, data_dir).classified)


def dealer_transfer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.dealer_transfer_scorecard(load_inputs(spark, data_dir).classified)


def statement_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return quality.statement_file_audit(i.files, i.lines)


def duplicate_movement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_movement_report(load_inputs(spark, data_dir).lines)


def unparseable_dates_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparseable_dates_quarantine(load_inputs(spark, data_dir).lines)


def unknown_movement_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_movement_types(load_inputs(spark, data_dir).movements)


def non_euro_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.non_euro_movements(load_inputs(spark, data_dir).lines)


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return quality.orphan_accounts(i.lines, i.accounts)


def idle_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return quality.idle_credit_lines(i.accounts, i.lines)


def late_booked_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return quality.late_booked_movements(i.movements, i.shift)


def late_file_arrivals(spark: SparkSession, data_dir: str, grace_days: int = 10) -> DataFrame:
    return quality.late_file_arrivals(load_inputs(spark, data_dir).files, grace_days)


def review_period_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return quality.review_period_validation(i.reviews, i.accounts)


def value_date_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_date_lag_profile(load_inputs(spark, data_dir).movements)


def movement_type_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.movement_type_monthly_totals(load_inputs(spark, data_dir).movements)


def ledger_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return quality.ledger_balance_check(i.movements, i.ledger, i.accounts)


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_utilization_quantiles(load_inputs(spark, data_dir).closing)


def approx_active_accounts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_accounts_by_day(load_inputs(spark, data_dir).movements)


def approx_transfer_amount_quantiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return approx.approx_transfer_amount_quantiles_by_area(i.movements, i.accounts)


def unnecessary_transfer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-ups were unnecessary, for every dealer: the classified transfer days
    with the dealer's code, name and area, so analysts can follow up directly."""
    i = load_inputs(spark, data_dir)
    dealers = i.accounts.select("account_id", "dealer_code", F.trim("dealer_name").alias("dealer_name"), "area")
    return i.classified.join(dealers, "account_id", "left")


def daily_utilization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_utilization_report(load_inputs(spark, data_dir), run_dir(spark, "daily_utilization"),
                                            CHART_PERIOD)


def positive_balance_transfer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.positive_balance_transfer_audit(load_inputs(spark, data_dir), run_dir(spark, "audit"))


def transfer_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transfer_classification_report(load_inputs(spark, data_dir), run_dir(spark, "classification"))


def transfer_classification_with_flows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transfer_classification_with_flows_report(
        load_inputs(spark, data_dir), run_dir(spark, "classification_with_flows")
    )


def export_account_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.export_account_reports(load_inputs(spark, data_dir), run_dir(spark, "account_reports"))


def ingest_statement_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load statement files into the movements table at ``root``; without one, into a new folder.

    A run that was stopped goes on where it left off if it is given the same ``root``.
    """
    i = load_inputs(spark, data_dir)
    return ingest.ingest_statement_files(
        spark, i.lines, i.files, root or run_dir(spark, "ingest"), cutoffs=[dt.datetime(2025, 1, 1)]
    )


def incremental_ledger_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the movements and the ledger stored at ``root`` up to date; without one, build them in a new folder.

    Run again on the same ``root`` after more lines were loaded, after credit lines
    changed, or to go on after a stop.
    """
    i = load_inputs(spark, data_dir)
    return ingest.incremental_ledger_update(spark, i.lines, i.accounts, root or run_dir(spark, "incremental"))


def smallest_topups_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ups made against the least that would have kept each account within its limit and out of credit."""
    i = load_inputs(spark, data_dir)
    return least_topups(i.ledger, i.accounts)


def utilization_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account's level of credit use changed for good, and the level before and after."""
    return regimes_of(load_inputs(spark, data_dir).closing)


def exact_invoice_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ups that equal the sum of some open invoices, and which invoices these are."""
    i = load_inputs(spark, data_dir)
    return exact_sets_of(invoices_and_topups(i.movements, i.shift), i.shift)


def misspelt_type_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reconciliations that overlook differently written types; the texts are listed in a table below the shared folder."""
    movements = stored(misspelt.meant_movements(load_inputs(spark, data_dir).movements), "meant_movements")
    misspelt.misspelt_types(movements).write.parquet(run_dir(spark, "misspelt_types"))
    return misspelt.misspelt_type_impact(movements)


def dealer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers that hold credit lines under several codes, with their joint limit and drawn amount."""
    i = load_inputs(spark, data_dir)
    return groups_of(i.accounts, i.lines)


def interest_charge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest charged each quarter against the amount drawn, reckoned by value date."""
    i = load_inputs(spark, data_dir)
    return interest_check_of(i.movements, i.accounts)


def anonymized_statement_export(spark: SparkSession, data_dir: str, key: str = "share-key") -> DataFrame:
    """Statements, credit lines and review requests to share outside, written below the shared folder.

    Give a secret ``key`` of your own; exports under one key refer to an account alike.
    """
    return reports.anonymized_export(load_inputs(spark, data_dir), run_dir(spark, "anonymized"), key)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in a few groups that use and top up their credit line alike."""
    ledger = reports.store_ledger(load_inputs(spark, data_dir), run_dir(spark, "ledger"))
    scorecard = classify.dealer_transfer_scorecard(classify.classify_transfers(ledger))
    return segments_of(account_measures(daily.daily_closing(ledger), scorecard))
