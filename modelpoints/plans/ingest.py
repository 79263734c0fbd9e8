"""Loading a month's extract into a month-partitioned coverage table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelpoints.plans.sql import EXTRACT_COLUMNS_SQL, NORMALISED_EXTRACT_CTE, with_ctes
from modelpoints.schemas import EXTRACT_COLUMNS, STRUC_UL
from modelpoints.session import run_dir
from modelpoints.sources import check_files, read_snapshot, write_month_partition, write_new_table

# Removed copies of one row are written out in blocks of this many, each by any task.
COPY_BLOCK = 10_000


def ingest_month(spark: SparkSession, tables_dir: str, table_path: str, period: int = 201902) -> DataFrame:
    """Replace month ``period`` of the coverage table at ``table_path`` with the
    extract's rows of that month (declared schema, normalised codes); other months
    stay. Rerunning, also after a stop, leaves the same table. A file of the extract
    that lacks a column or stores it with another type fails the load by name."""
    check_files(spark, tables_dir, "struc_ul")
    write_month_partition(read_snapshot(spark, tables_dir, period), table_path, period)
    return spark.read.schema(STRUC_UL).parquet(table_path).where(F.col("period") == period)


def snapshot_ingest(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Load the month into a fresh month-partitioned table and read it back."""
    path = os.path.join(run_dir(spark, "snapshot_ingest"), "struc_ul")
    return ingest_month(spark, tables_dir, path, period).select(*EXTRACT_COLUMNS)


def separate_repeats(extract: DataFrame, kept_path: str, removed_path: str) -> None:
    """Store ``extract`` without copied and re-extracted rows, and the removed rows apart.

    Rows that agree in all but ``extracted_at`` are copies of one row; the latest extraction
    stays. Copies are counted before anything is sorted, so a row repeated very often is as
    cheap as any other, and only their number travels until they are written.
    """
    values = [c for c in extract.columns if c != "extracted_at"]
    latest = Window.partitionBy(*values).orderBy(F.col("extracted_at").desc_nulls_last())
    counted = (
        extract.groupBy(*extract.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_kept", (F.row_number().over(latest) == 1).cast("long"))
    )
    path = os.path.join(run_dir(extract.sparkSession, "extract_repeats"), "counted")
    write_new_table(counted, path)
    counted = extract.sparkSession.read.schema(counted.schema).parquet(path)
    write_new_table(counted.where("_kept = 1").select(*extract.columns), kept_path)
    left = F.col("_copies") - F.col("_kept")
    blocks = (
        counted.where(left > 0)
        .withColumn("_left", left)
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((left - 1) / COPY_BLOCK))))
        .repartition("_block", *values)
    )
    in_block = F.least(F.lit(COPY_BLOCK), F.col("_left") - F.col("_block") * COPY_BLOCK).cast("int")
    removed = blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), in_block)))
    write_new_table(removed.select(*extract.columns), removed_path)


def extract_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract of all months without repeated rows, stored next to the removed rows."""
    folder = run_dir(spark, "extract_without_repeats")
    kept = os.path.join(folder, "struc_ul")
    extract = read_snapshot(spark, tables_dir).select(*EXTRACT_COLUMNS)
    separate_repeats(extract, kept, os.path.join(folder, "removed_rows"))
    return spark.read.schema(extract.schema).parquet(kept)


EXTRACT_WITHOUT_REPEATS_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + f"""
SELECT {EXTRACT_COLUMNS_SQL.replace("extracted_at", "max(extracted_at) AS extracted_at")}
FROM cov_all GROUP BY {EXTRACT_COLUMNS_SQL.replace(", extracted_at", "")}"""
