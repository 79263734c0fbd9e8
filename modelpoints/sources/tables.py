"""Readers for the monthly extract, the second portfolio and the hand-kept lookups.

Each table is a Parquet dataset named ``<name>.parquet`` in a folder of tables. Tables
are read with their declared schema so a changed upstream type fails loudly instead of
flowing through as a silent cast, and filters on ``period`` reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelpoints import schemas
from modelpoints.functions.codes import normalise_codes


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or stored with another type."""
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        actual = by_name.get(field.name.lower())
        if actual is None:
            problems.append(f"missing column {field.name}")
        elif actual != field.dataType:
            problems.append(f"column {field.name} is {actual.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))


def check_files(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Check the schema of every file of a table; only the footers are read."""
    for path in spark.read.parquet(table_path(tables_dir, name)).inputFiles():
        check_schema(spark.read.parquet(path).schema, schemas.TABLES[name], f"{name}, file {path}")


def read_table(
    spark: SparkSession, tables_dir: str, name: str, undeclared: bool = False
) -> DataFrame:
    """Read a table and check its stored schema against the declared one.

    The folder is listed once and only Parquet footers are read for the check; the
    declared columns are then selected by name, which fixes column order for every
    later step and prunes any extra stored columns. With ``undeclared`` those follow
    the declared ones.
    """
    declared = schemas.TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    check_schema(df.schema, declared, name)
    names = [f.name for f in declared.fields]
    if undeclared:
        known = {n.lower() for n in names}
        names += [c for c in df.columns if c.lower() not in known]
    return df.select(*[F.col(f"`{n}`") for n in names])


def read_snapshot(
    spark: SparkSession, tables_dir: str, period: int | None = None, normalise: bool = True,
    undeclared: bool = False,
) -> DataFrame:
    """Rows of the coverage extract for one month (all months when ``period`` is None).

    Codes are upper-cased without trailing blanks, since the source system pads and
    mixes case. Duplicates and nulls are kept as read.
    """
    df = read_table(spark, tables_dir, "struc_ul", undeclared)
    if period is not None:
        df = df.where(F.col("period") == F.lit(period))
    return normalise_codes(df, schemas.EXTRACT_CODE_COLUMNS) if normalise else df


def read_gmdt(
    spark: SparkSession, tables_dir: str, period: int | None = None, undeclared: bool = False
) -> DataFrame:
    """Model points of the second portfolio, for one month or all of them."""
    df = read_table(spark, tables_dir, "gmdt", undeclared)
    if period is not None:
        df = df.where(F.col("period") == F.lit(period))
    return df


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it holds at most ``max_rows``.

    Lookups are hand-kept and small, but nothing stops one from growing; beyond the
    bound the join is left to the planner (sort-merge or a runtime broadcast).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


@dataclass(frozen=True)
class Lookups:
    """The three product lookups with normalised codes, broadcast when size allows.

    Each is read at its first use, with undeclared columns after the declared ones."""

    spark: SparkSession
    tables_dir: str
    max_rows: int

    def _load(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.tables_dir, name, undeclared=True)
        return bounded_broadcast(normalise_codes(rows, schemas.LOOKUP_CODE_COLUMNS[name]), self.max_rows)

    @cached_property
    def dist_model(self) -> DataFrame:
        return self._load("ul_dist_model")

    @cached_property
    def spcode(self) -> DataFrame:
        return self._load("spcode")

    @cached_property
    def ul_model(self) -> DataFrame:
        return self._load("ul_model")


def load_lookups(spark: SparkSession, tables_dir: str, max_rows: int = 1_000_000) -> Lookups:
    return Lookups(spark, tables_dir, max_rows)
