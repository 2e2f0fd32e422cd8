import datetime as dt
import re
from decimal import Decimal

from golden import MOVES, accounts, raw_lines
from pyspark.sql import functions as F

from revline.functions.dates import lookback_date, parse_day_month_year
from revline.operators import classify, daily, ledger
from revline.operators.movements import dealt_by_movement, normalize_movements, parse_copies

D = dt.date


def _ledger(spark, moves=MOVES, **acc):
    return ledger.build_ledger(normalize_movements(raw_lines(spark, moves)), accounts(spark, **acc), shift=2)


def test_date_layouts(spark):
    texts = ["5-1-2024", "05.01.2024", "05012024", " 05/01/2024 ", "5/1/2024", "31/02/2024", "", "junk", None,
             "05/01/24", "2024-01-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day_month_year(F.col("t")).alias("d")).collect()]
    assert got == [D(2024, 1, 5)] * 5 + [None] * 6


def test_reading_lines_is_compiled(spark, capsys):
    # Java only interprets methods of more than 8,000 bytes of code, which takes several times as long
    parse_copies(raw_lines(spark, MOVES)).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_sunday_looks_back_to_thursday(spark):
    df = spark.createDataFrame([(D(2024, 1, 14),), (D(2024, 1, 13),), (D(2024, 1, 15),), (D(2024, 1, 16),)], "d date")
    got = [r.l for r in df.select(lookback_date(F.col("d")).alias("l")).collect()]
    assert got == [D(2024, 1, 11), D(2024, 1, 10), D(2024, 1, 12), D(2024, 1, 15)]


def test_null_amount_blanks_later_balances_and_classes(spark):
    moves = [m if m[0] != 6 else (6, m[1], m[2], m[3], None) for m in MOVES]
    led = _ledger(spark, moves)
    rows = {r.seq: r for r in led.collect()}
    for s in range(1, 16):
        assert (rows[s].balance is None) == (s >= 6)
        assert (rows[s].utilization is None) == (s >= 6)
    classes = {r.op_date: r.category_code for r in classify.classify_transfers(led).collect()}
    assert all(code is None for day, code in classes.items() if day >= D(2024, 1, 8))
    assert classes[D(2024, 1, 4)] is not None


def test_null_booking_date_keeps_balances(spark):
    moves = [m if m[0] != 6 else (6, None, m[2], m[3], m[4]) for m in MOVES]
    led = _ledger(spark, moves)
    rows = {r.seq: r for r in led.collect()}
    assert rows[6].balance == Decimal("250.00") and rows[6].credit_limit is None
    closing = daily.daily_closing(led).collect()
    assert len(closing) == 11
    prev = {r.op_date: r.prev_balance for r in classify.previous_closing(led).collect()}
    assert prev[D(2024, 1, 8)] == Decimal("200.00")
    flows = classify.classification_with_flows(led).collect()
    undated = [r for r in flows if r.op_date is None]
    assert len(undated) == 1 and str(undated[0].loan_disbursements) == "50.00"


def test_zero_limit_gives_infinite_utilization(spark):
    led = _ledger(spark, [(1, "02/01/2024", "02/01/2024", "Pagamenti diversi", -10.0)], limit="0", opening="0",
                  previous=None, effective=None)
    row = [r for r in led.collect() if not r.is_opening][0]
    assert row.utilization == float("inf")


def test_negative_opening_balance_has_null_utilization(spark):
    led = _ledger(spark, opening="-50")
    opening = [r for r in led.collect() if r.is_opening][0]
    assert opening.utilization is None and opening.balance == Decimal("-50.00")


def test_unsorted_booking_dates_give_one_closing_row_per_day(spark):
    moves = [(1, "03/01/2024", "03/01/2024", "Commissioni", -1.0), (2, "02/01/2024", "02/01/2024", "Commissioni", -1.0),
             (3, "03/01/2024", "03/01/2024", "Commissioni", -1.0), (4, "02/01/2024", "02/01/2024", "Commissioni", -1.0)]
    rows = daily.daily_closing(_ledger(spark, moves)).collect()
    assert sorted((r.op_date, r.seq) for r in rows) == [(D(2024, 1, 2), 4), (D(2024, 1, 3), 3)]


def test_account_without_credit_line(spark):
    moves = normalize_movements(raw_lines(spark, account_id=2))
    led = ledger.build_ledger(moves, accounts(spark, account_ids=(1,)), shift=2).collect()
    mine = [r for r in led if r.account_id == 2]
    assert len(mine) == 15 and all(r.balance is None and r.credit_limit is None for r in mine)
    assert [r.account_id for r in led if r.is_opening] == [1]


def test_account_without_movements_has_only_its_opening_row(spark):
    moves = normalize_movements(raw_lines(spark, account_id=2))
    led = ledger.build_ledger(moves, accounts(spark, account_ids=(1,)), shift=2)
    mine = [r for r in led.collect() if r.account_id == 1]
    assert len(mine) == 1 and mine[0].is_opening


def test_two_accounts_shuffled_give_the_same_results(spark):
    one = raw_lines(spark, account_id=1)
    two = raw_lines(spark, account_id=2)
    both = one.unionByName(two).repartition(7)
    led = ledger.build_ledger(normalize_movements(both), accounts(spark, account_ids=(1, 2)), shift=1)
    got = classify.classify_transfers(led).collect()
    a = sorted((r.op_date, r.category_code) for r in got if r.account_id == 1)
    b = sorted((r.op_date, r.category_code) for r in got if r.account_id == 2)
    assert a == b and len(a) == 8


def test_copies_give_one_movement(spark):
    lines = raw_lines(spark)
    dup = lines.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1 day"))
    moves = normalize_movements(lines.unionByName(dup).unionByName(lines))
    assert moves.count() == 15


def test_over_limit_episodes_follow_carried_balances(spark):
    # closing rows made up for the test: (account, day, utilisation)
    rows = [
        (1, D(2025, 12, 1), 0.5),
        (1, D(2025, 12, 3), 1.2),
        (1, D(2025, 12, 5), 1.5),
        (1, D(2025, 12, 8), 0.9),
        (1, D(2025, 12, 10), float("inf")),
        (1, D(2025, 12, 11), None),
        (1, D(2025, 12, 20), 1.01),
        (2, D(2025, 12, 30), 1.0),
    ]
    closing = spark.createDataFrame(rows, "account_id long, op_date date, utilization double")
    got = sorted(tuple(r) for r in daily.over_limit_episodes(closing, D(2025, 12, 31)).collect())
    assert got == [
        (1, D(2025, 12, 3), D(2025, 12, 7), 5, 2, 1.5),
        (1, D(2025, 12, 10), D(2025, 12, 10), 1, 1, float("inf")),
        (1, D(2025, 12, 20), D(2025, 12, 31), 12, 1, 1.01),
    ]


def test_dealer_group_exposure_adds_the_group_lines(spark):
    # closing rows and credit lines made up for the test: lines 1 and 2 share dealer DLR1
    closing = spark.createDataFrame(
        [
            (1, D(2025, 1, 2), Decimal("-300.00"), Decimal("1000.00"), 0.3),
            (2, D(2025, 1, 2), Decimal("50.00"), Decimal("500.00"), 0.0),
            (3, D(2025, 1, 2), None, Decimal("0.00"), None),
            (3, D(2025, 1, 3), Decimal("-10.00"), Decimal("0.00"), float("inf")),
            (4, D(2025, 1, 2), Decimal("-5.00"), None, None),  # no credit line: no dealer
        ],
        "account_id long, op_date date, balance decimal(18,2), credit_limit decimal(18,2), utilization double",
    )
    acc = spark.createDataFrame([(1, "DLR1"), (2, "DLR1"), (3, "DLR3")], "account_id long, dealer_code string")
    out = daily.dealer_group_daily_exposure(closing, acc, D(2025, 1, 3)).collect()
    got = {(r.dealer_code, r.day): r for r in out}
    assert len(out) == 4 and got[("DLR1", D(2025, 1, 3))].accounts == 2
    g = got[("DLR1", D(2025, 1, 2))]
    assert (g.accounts, g.drawn, g.in_credit, g.limits, g.unknown_balances) == (
        2, Decimal("300.00"), Decimal("50.00"), Decimal("1500.00"), 0)
    assert g.utilization == 0.2
    assert (got[("DLR3", D(2025, 1, 2))].unknown_balances, got[("DLR3", D(2025, 1, 2))].utilization) == (1, 0.0)
    assert got[("DLR3", D(2025, 1, 3))].utilization == float("inf")


def test_dealer_group_exposure_is_summed_before_it_is_spread_over_days(spark):
    # made up for the test: 300 lines of one dealer, each with one movement
    closing = spark.range(300).selectExpr(
        "id as account_id", "date'2025-01-01' as op_date", "cast(-1 as decimal(18,2)) as balance",
        "cast(4 as decimal(18,2)) as credit_limit", "0.25D as utilization",
    )
    acc = spark.range(300).selectExpr("id as account_id", "'DLR1' as dealer_code")
    out = daily.dealer_group_daily_exposure(closing, acc, D(2025, 12, 31))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate")
    days = out.collect()
    assert len(days) == 365
    assert {(r.accounts, r.drawn, r.limits, r.utilization) for r in days} == {(300, Decimal(300), Decimal(1200), 0.25)}


def test_large_tables_get_tasks_of_bounded_size(spark):
    ids = spark.range(4000)
    texts = {"data_operazione": F.lit("05/01/2024"), "data_valuta": F.lit("05/01/2024"), "descrizione": F.lit("x"), "divisa": F.lit("EUR")}
    lines = ids.select(F.floor(F.col("id") / 200).alias("account_id"), F.floor(F.col("id") / 2).alias("seq"), F.lit("f").alias("file_name"),
                       F.lit(dt.datetime(2024, 2, 1)).alias("loaded_at"), F.lit(1.0).alias("importo"), *[v.alias(k) for k, v in texts.items()])
    dealt = dealt_by_movement(lines, 100)
    assert dealt.rdd.getNumPartitions() == 40
    sizes = normalize_movements(dealt).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 2000
    assert max(r["count"] for r in sizes) < 100
    assert dealt_by_movement(lines, 1000) is lines
