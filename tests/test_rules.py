"""Row-level rules checked against plain Python versions of the same rules, on
hand-built rows that include unknown codes, nulls and impossible dates."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from modelpoints.functions import ages, amounts, codes, dates


def python_age(e_yr, e_mo, e_day, b_yr, b_mo, b_day, legacy):
    y, m = e_yr - b_yr, e_mo - b_mo
    if legacy and b_yr < 1940 and b_mo < 4:
        return y - 1
    if m > 6:
        return y + 1
    if m == 6:
        return y + 1 if b_day <= e_day else y
    if -6 < m < 6:
        return y
    if m == -6:
        behind = b_day >= e_day if legacy else b_day > e_day
        return y - 1 if behind else y
    return y - 1


def test_entry_ages_match_python_rule(spark):
    rng = random.Random(7)
    rows = [
        (rng.randint(1990, 2019), rng.randint(1, 12), rng.randint(1, 31),
         rng.randint(1930, 2005), rng.randint(1, 12), rng.randint(1, 31))
        for _ in range(2000)
    ]
    # Edge cases: exactly six months apart with equal and adjacent days, early births.
    rows += [(2019, 7, 15, 1980, 1, 15), (2019, 1, 15, 1980, 7, 15), (2019, 1, 14, 1980, 7, 15),
             (2019, 1, 16, 1980, 7, 15), (2010, 5, 1, 1939, 3, 31), (2010, 5, 1, 1939, 4, 1)]
    df = spark.createDataFrame(rows, "e_yr int, e_mo int, e_day int, b_yr int, b_mo int, b_day int")
    cols = [F.col(c) for c in df.columns]
    got = df.select(*cols, ages.entry_age_legacy(*cols).alias("legacy"),
                    ages.entry_age_corrected(*cols).alias("corrected")).collect()
    for r in got:
        parts = tuple(r[:6])
        assert r["legacy"] == python_age(*parts, legacy=True), parts
        assert r["corrected"] == python_age(*parts, legacy=False), parts


def test_premium_frequency_and_codes(spark):
    rows = [("S", "R1LD"), ("Y", "R3LD"), ("H", "R5LD"), ("Q", "R7PD"), ("M", "HI01"),
            ("X", "R1LD"), (None, "R1LD"), ("M", "R1TD"), ("X", "R1TD"), ("M", None), ("M", "CM01X2")]
    df = spark.createDataFrame(rows, "mode string, plan string")
    got = df.select(
        codes.premium_frequency(F.col("mode"), F.col("plan")).alias("freq"),
        codes.component_name(F.col("plan")).alias("component"),
        codes.is_base_by_component(F.col("plan")).alias("base"),
    ).collect()
    assert [r["freq"] for r in got] == [1, 1, 2, 4, 12, None, None, 1, 1, 12, 12]
    assert [r["component"] for r in got] == [
        "Basic", "Basic", "Basic", None, None, "Basic", "Basic", "Topup", "Topup", None, None]
    assert [r["base"] for r in got] == [True, True, True, True, False, True, True, False, False, None, False]


def test_code_normalisation_and_sex(spark):
    df = spark.createDataFrame([("sc",), ("SC  ",), (" SC",), (None,)], "c string")
    assert [r[0] for r in df.select(codes.normalised(F.col("c"))).collect()] == ["SC", "SC", " SC", None]
    sx = spark.createDataFrame([("M",), ("F",), ("U",), (None,)], "s string")
    assert [r[0] for r in sx.select(codes.sex_code(F.col("s"))).collect()] == [0, 1, None, None]


def test_legacy_unit_value_and_rounding(spark):
    values = ["1.23999", "1.23499", "1.235", "1.23", "0.004", "-1.5", "2.5"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(20,6)")
    got = df.select(
        amounts.legacy_unit_value(F.col("v")).alias("unit"),
        amounts.round_whole(F.col("v")).alias("whole"),
        amounts.floor_whole(F.col("v")).alias("floor"),
    ).collect()
    assert [r["unit"] for r in got] == [Decimal(x) for x in
                                         ["1.24", "1.23", "1.23", "1.23", "0.00", "-1.50", "2.50"]]
    assert [r["whole"] for r in got] == [Decimal(x) for x in ["1", "1", "1", "1", "0", "-2", "3"]]
    assert [r["floor"] for r in got] == [Decimal(x) for x in ["1", "1", "1", "1", "0", "-2", "2"]]


def test_date_parts_of_impossible_dates(spark):
    rows = [(Decimal(20190228),), (Decimal(19790431),), (Decimal(20190230),), (None,)]
    df = spark.createDataFrame(rows, "d decimal(8,0)")
    got = df.select(dates.day_part(F.col("d")), dates.month_part(F.col("d")),
                    dates.year_part(F.col("d")), dates.is_valid_yyyymmdd(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(28, 2, 2019, True), (31, 4, 1979, False),
                                       (30, 2, 2019, False), (None, None, None, False)]


def test_annualised_premium_nulls(spark):
    df = spark.createDataFrame(
        [(Decimal("100.50"), Decimal("0"), Decimal("1.25"), 12), (Decimal("10"), None, Decimal("0"), 1)],
        "op decimal(18,2), ehp decimal(18,2), eop decimal(18,2), f int",
    )
    got = df.select(amounts.annualise(
        amounts.modal_total(F.col("op"), F.col("ehp"), F.col("eop")), F.col("f"))).collect()
    assert [r[0] for r in got] == [Decimal("1221.00"), None]


def test_build_blockers_on_built_rows(spark):
    import datetime as dt

    from modelpoints.operators.quality import ambiguous_valuation_dates, build_blockers

    # Made-up coverage rows: two impossible entry dates, a CM rider whose sum rounds to
    # zero, one that rounds to one, and ordinary rows.
    rows = [
        (201902, "UL0000000001", "R1LD", Decimal(20190230), Decimal("100.00")),
        (201902, "UL0000000002", "R1LD", Decimal(20181301), Decimal("100.00")),
        (201902, "UL0000000003", "CM01", Decimal(20180101), Decimal("0.49")),
        (201902, "UL0000000003", "CM01", Decimal(20180101), Decimal("0.49")),
        (201902, "UL0000000004", "CM02", Decimal(20180101), Decimal("0.50")),
        (201902, "UL0000000005", "R1LD", None, Decimal("0")),
        (201902, "UL0000000006", "HI01", Decimal(20160229), None),
    ]
    cov = spark.createDataFrame(rows, "period int, polno string, plan string, doi decimal(8,0), cur_sa decimal(18,2)")
    got = sorted((r["polno"], r["reason"]) for r in build_blockers(cov).collect())
    assert got == [("UL0000000001", "invalid_doi"), ("UL0000000002", "invalid_doi"),
                   ("UL0000000003", "zero_cm_sum_assured"), ("UL0000000003", "zero_cm_sum_assured")]
    vd = spark.createDataFrame([(201902, dt.date(2019, 2, 28)), (201902, dt.date(2019, 2, 27)),
                                (201901, dt.date(2019, 1, 31))], "period int, end_date_e date")
    amb = ambiguous_valuation_dates(vd).collect()
    assert [(r["period"], r["polno"], r["reason"]) for r in amb] == [(201902, None, "several_valuation_dates")]
