from decimal import Decimal

from pyspark.sql import functions as F

from tillsight.functions.exact import half_up_mean, half_up_ratio
from tillsight.functions.parsing import clean_text, contains_folded, fold_text, read_date, read_int, read_money


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("x")).first().x


# Field values below are made up for the tests, typed the way hand-entered forms arrive.


def test_integers_keep_digits_and_signs(spark):
    cases = {"12.5": 125, "1e3": 13, "--5": 0, "abc": 0, None: 0, " 42 ": 42, "-7": -7, "+3x": 3, "5-3": 5}
    for raw, want in cases.items():
        assert _one(spark, read_int, raw) == want, raw


def test_money_keeps_dots_and_rounds_half_up(spark):
    cases = {"P1,234.50": Decimal("1234.50"), "₱955.50": Decimal("955.50"), "72.2e1": Decimal("72.21"),
             "1.235": Decimal("1.24"), "1.2349": Decimal("1.23"), "-1.235": Decimal("-1.24"), "5.": Decimal("5.00"),
             ".5": Decimal("0.50"), "abc": Decimal("0.00"), None: Decimal("0.00"), "--5": Decimal("0.00")}
    for raw, want in cases.items():
        assert _one(spark, read_money, raw) == want, raw


def test_dates_must_be_real_and_exact(spark):
    import datetime as dt

    assert _one(spark, read_date, "2025-07-01") == dt.date(2025, 7, 1)
    assert _one(spark, read_date, " <b>2025-07-01</b> ") == dt.date(2025, 7, 1)
    for bad in ("2025/07/01", "2025-02-31", "", None, "2025-7-1"):
        assert _one(spark, read_date, bad) is None, bad


def test_clean_text_strips_tags_and_edges(spark):
    assert _one(spark, clean_text, "  <b>Maluri</b> Bleach \t") == "Maluri Bleach"
    assert _one(spark, clean_text, None) is None


def test_folding_ignores_case_and_accents(spark):
    assert _one(spark, fold_text, "PIÑA Crème") == "pina creme"
    df = spark.createDataFrame([("Besa Piña Juice",), ("100%_pure",), ("Other",)], "v string")
    assert [r.v for r in df.where(contains_folded("v", "PINA")).collect()] == ["Besa Piña Juice"]
    assert [r.v for r in df.where(contains_folded("v", "%_")).collect()] == ["100%_pure"]
    assert df.where(contains_folded("v", "o%r")).count() == 0


def test_exact_ratio_and_mean(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00"), 3), (Decimal("-0.05"), Decimal("1.00"), 0)],
                               "a decimal(24,2), b decimal(24,2), n long")
    rows = df.select(half_up_ratio(F.col("a"), F.col("b"), 100, 1).alias("r"),
                     half_up_mean(F.col("a"), F.col("n")).alias("m")).collect()
    assert rows[0].r == Decimal("33.3") and rows[0].m == Decimal("0.333333")
    assert rows[1].r == Decimal("-5.0") and rows[1].m == Decimal("0")
