"""Each report returns exactly the rows its SQL statement describes, on the small
tables and on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from table_helpers import assert_matches_sql, duck
from modelpoints.plans import extract_reports as er
from modelpoints.plans import (
    catch_up,
)


def test_key_date_consistency_finds_other_dates(spark, small_dir, tmp_path):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from modelpoints.sources import read_table

    # Made-up variant of the small tables: some key dates moved a day earlier, one
    # month's valuation date removed.
    tables = str(tmp_path)
    ext = read_table(spark, small_dir, "struc_ul")
    moved = F.when((F.col("period") == 201902) & F.col("polno").endswith("1"),
                   F.lit(Decimal(20190227)).cast("decimal(8,0)")).otherwise(F.col("key_dte"))
    ext.withColumn("key_dte", moved).write.parquet(f"{tables}/struc_ul.parquet")
    read_table(spark, small_dir, "val_date").where("period <> 201812").write.parquet(f"{tables}/val_date.parquet")
    got = {r["period"]: r for r in er.key_date_consistency(spark, tables).collect()}
    assert got[201902]["other_key_date_rows"] > 0
    assert got[201812]["end_date_e"] is None
    assert got[201812]["other_key_date_rows"] == got[201812]["in_force_rows"]
    assert_matches_sql(er.key_date_consistency(spark, tables), duck(tables), er.KEY_DATE_CONSISTENCY_SQL)
