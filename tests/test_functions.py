"""Scalar column functions: period rules, match keys, date parsing, rounding."""

import datetime as dt

import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from slaframe.config import Settings
from slaframe.functions.dates import parse_ticket_timestamp
from slaframe.functions.numbers import round1
from slaframe.functions.text import match_key, match_key_py, trim_ws
from slaframe.operators.periods import detect_period

# File name -> (period, rule) with the clock at 2027-11-15.
FILE_NAMES = {
    "desk/tickets 2026-05.csv": ("2026-05-01", 1),
    "desk/2026_05.xlsx": ("2026-05-01", 1),
    "desk/05-2026.csv": ("2026-05-01", 2),
    "desk/Maio 2026.xlsx": ("2026-05-01", 3),
    "desk/março.csv": ("2027-03-01", 3),
    "desk/dez e jan 2026.csv": ("2026-01-01", 3),
    "desk/setor 2026.csv": ("2026-09-01", 3),
    "desk/base 7 2025.csv": ("2025-07-01", 4),
    "desk/chamados_2026-05.csv": ("2027-05-01", 4),
    "desk/chamados_maio_2026.csv": ("2027-11-01", 5),
    "desk/base 2025.csv": ("2027-11-01", 5),
    "desk/CHAMADOS 2025-07 (corrigido).csv": ("2025-07-01", 1),
}


def test_period_rules(spark):
    df = spark.createDataFrame([(n,) for n in FILE_NAMES], "file_name string")
    period, rule = detect_period(F.col("file_name"), Settings(as_of=dt.date(2027, 11, 15)))
    got = {r["file_name"]: (r["p"].isoformat(), r["rule"]) for r in df.select("file_name", period.alias("p"), rule.alias("rule")).collect()}
    assert got == FILE_NAMES


TEXT = st.text(alphabet=st.characters(min_codepoint=0x20, exclude_categories=["Cs", "Cn"]), min_size=1, max_size=30)


@hsettings(max_examples=10, deadline=None)
@given(st.lists(TEXT, min_size=20, max_size=50))
def test_match_key_agrees_with_python(spark, texts):
    rows = [(t,) for t in texts]
    df = spark.createDataFrame(rows, "t string")
    got = [r["k"] for r in df.select(match_key(F.col("t")).alias("k")).collect()]
    assert got == [match_key_py(t) for (t,) in rows]


def test_match_key_folds_letters_of_any_kind(spark):
    keys = {"Razão  Social": "razao social", "Nº do Chamado": "no do chamado", None: "", "ÓRBITA-Ltda.": "orbita ltda",
            "\ufb01nal": "final", "\u0132ssel": "ijssel", "\u00bc": "1 4", "a\u20d7b": "ab"}
    df = spark.createDataFrame([(t,) for t in keys], "t string")
    assert [r[0] for r in df.select(match_key(F.col("t"))).collect()] == list(keys.values())
    assert [match_key_py(t) for t in keys] == list(keys.values())


def test_match_key_needs_no_pattern_for_plain_names(spark):
    # Only texts in other scripts reach the pattern, which takes far longer than the rest.
    names = {"A & B  S/A": "a b s a", " (Ana_Só)\t": "ana so", "a\x00b\x7f": "a b", "--": ""}
    df = spark.createDataFrame([(t,) for t in names], "t string")
    plan = df.select(match_key(F.col("t")).alias("k"))
    assert [r.k for r in plan.collect()] == list(names.values()) == [match_key_py(t) for t in names]
    steps = plan._jdf.queryExecution().analyzed().toString()
    assert steps.count("regexp_replace") == steps.count("ELSE regexp_replace") == 1


def test_trim_keeps_inner_text(spark):
    df = spark.createDataFrame([("  Beta  Sul\t",), ("   ",)], "t string")
    assert [r[0] for r in df.select(trim_ws(F.col("t"))).collect()] == ["Beta  Sul", ""]


DATES = [
    ("04/05/2026 08:00", False, dt.datetime(2026, 5, 4, 8, 0)),
    ("4/5/2026 8:00:59", False, dt.datetime(2026, 5, 4, 8, 0, 59)),
    ("04/05/2026", False, dt.datetime(2026, 5, 4)),
    ("2024-08-04 17:36:00", False, dt.datetime(2024, 8, 4, 17, 36)),
    ("2024-08-04 17:36", False, dt.datetime(2024, 8, 4, 17, 36)),
    (" 2024-02-29 ", False, dt.datetime(2024, 2, 29)),
    ("31/02/2025 10:00", False, None),
    ("00/00/0000 00:00", False, None),
    ("2023-02-29", False, None),
    ("NA", False, None),
    ("-", False, None),
    ("45432.5416666", False, None),
    ("45432.5416666", True, dt.datetime(2024, 5, 20, 13, 0)),
    ("45432", True, dt.datetime(2024, 5, 20)),
]


def test_date_parsing(spark):
    df = spark.createDataFrame([(t, w) for t, w, _ in DATES], "t string, w boolean")
    got = [r[0] for r in df.select(parse_ticket_timestamp(F.col("t"), F.col("w"))).collect()]
    assert got == [e for _, _, e in DATES]


def test_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("05/11/2017 00:15",)], "t string")
        assert df.select(parse_ticket_timestamp(F.col("t"))).first()[0] == dt.datetime(2017, 11, 5, 0, 15)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("x,expected", [(0.35, 0.3), (0.25, 0.2), (6.25, 6.2), (29.30666, 29.3), (-2.05, -2.0), (12.5, 12.5)])
def test_round1_matches_python(spark, x, expected):
    assert round(x, 1) == expected
    assert spark.range(1).select(round1(F.lit(x))).first()[0] == expected


def test_days_months_and_hours_have_two_digits_at_most(spark):
    texts = ["004/05/2026 08:00", "4/005/2026 08:00", "4/5/2026 008:00", "4/5/20260 08:00", "4/5/2026 8:00", "04/05/2026"]
    df = spark.createDataFrame([(text,) for text in texts], "t string")
    got = [row[0] for row in df.select(parse_ticket_timestamp(F.col("t"))).collect()]
    assert got == [None] * 4 + [dt.datetime(2026, 5, 4, 8), dt.datetime(2026, 5, 4)]


def test_match_key_tries_no_long_pattern(spark):
    # A pattern that lists hundreds of characters is tried one by one on every letter of every name.
    plan = spark.range(1).select(match_key(F.col("id").cast("string")))._jdf.queryExecution().analyzed().toString()
    assert "RLIKE" not in plan


def test_dates_need_no_formatter(spark):
    cells = spark.createDataFrame([("5/1/2024 7:05",), ("05/01/2024 07:05",), (" 2024-01-05 07:05 ",), ("2024-1-5",), ("2024",)], "cell string")
    parsed = cells.select(parse_ticket_timestamp(F.col("cell")).alias("t"))
    assert [row.t for row in parsed.collect()] == [dt.datetime(2024, 1, 5, 7, 5)] * 3 + [None] * 2
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString().lower()
