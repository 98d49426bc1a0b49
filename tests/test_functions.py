import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from comanda.functions.dates import before_day_end, parse_date_text, utc_date
from comanda.functions.labels import CHANNEL, ORDER_STATUS, SHIFT, translate_label
from comanda.functions.numeric import growth_percent, percent_of, rounded_mean


def test_parse_date_text_accepts_four_layouts_only(spark):
    cases = [
        ("2023-01-05", dt.date(2023, 1, 5)),
        ("2023-01-05 10:11:12", dt.date(2023, 1, 5)),
        ("2023/02/03", dt.date(2023, 2, 3)),
        ("20230203", dt.date(2023, 2, 3)),
        ("05/01/2023", None),
        ("31/02/2023", None),
        ("2023-02-31", None),
        ("2023-1-5", None),
        ("sin fecha", None),
        ("N/A", None),
        ("", None),
        ("2023-01-05 ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert got == [e for _, e in cases]


def test_translation_ignores_case_and_accents_but_not_spaces(spark):
    values = ["TELÉFONO", "Telefono", "teléfono", "Local", "Local ", "App", None, "Devuelto"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(translate_label("s", CHANNEL)).collect()]
    assert got == ["Phone", "Phone", "Phone", "In-Store", "Local ", "App", None, "Devuelto"]
    statuses = spark.createDataFrame([("EN PREPARACION",), ("entregado ",)], "s string")
    got = [r[0] for r in statuses.select(translate_label("s", ORDER_STATUS)).collect()]
    assert got == ["In Preparation", "entregado "]
    shifts = spark.createDataFrame([("Manana (8-16h)",), ("NOCHE (18-02H)",)], "s string")
    got = [r[0] for r in shifts.select(translate_label("s", SHIFT)).collect()]
    assert got == ["Morning (8-16h)", "Night (18-02h)"]


def test_percentages_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 0), (5, None), (1, 200)], "a long, b long")
    got = [r[0] for r in df.select(percent_of(F.col("a"), F.col("b"))).collect()]
    assert got == [D("12.50"), D("66.67"), None, None, D("0.50")]
    money = spark.createDataFrame(
        [(D("57.00"), D("38.00")), (D("1.00"), D("0.00")), (D("-1.00"), D("8.00"))],
        "c decimal(20,2), p decimal(20,2)",
    )
    got = [r[0] for r in money.select(growth_percent(F.col("c"), F.col("p"))).collect()]
    assert got == [D("50.00"), None, D("-112.50")]


def test_utc_day_helpers(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 31, 23, 59, 59), dt.date(2022, 1, 1)),
         (dt.datetime(2022, 2, 1, 0, 0, 0), dt.date(2022, 1, 1))],
        "t timestamp, d date",
    )
    rows = df.select(utc_date("t"), before_day_end("t", "d", 30)).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2022, 1, 31), True), (dt.date(2022, 2, 1), False)]


def test_mean_is_rounded_once(spark):
    # 101 ratings with a mean of 4.00504950...: rounding to six places first would give 4.0051.
    ratings = [D("4.00")] * 50 + [D("4.01")] * 51
    df = spark.createDataFrame([(r,) for r in ratings], "rating decimal(3,2)")
    assert df.agg(rounded_mean("rating", 4, 7)).first()[0] == D("4.0050")
    assert df.where("rating > 9").agg(rounded_mean("rating", 4, 7)).first()[0] is None
