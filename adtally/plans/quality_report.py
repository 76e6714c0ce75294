"""Run all data quality checks in a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.ingest.loaders import read_input_rows
from adtally.operators.joins import union_all
from adtally.quality.checks import find_violations, count_table_rows
from adtally.schemas import CORE_SCHEMAS, CoreTables
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store


def check_quality(tables: CoreTables, source: str, store: Store) -> DataFrame:
    """Write violations to ``offenders/<source>/<check>``; return row counts per table and check."""
    violations = store.section(f"offenders/{source}").replace_all(
        find_violations(tables)
    )
    counts = count_table_rows(tables.by_name() | violations, "check_name")
    return counts.select(F.lit(source).alias("source"), "*")


def run_data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the stored tables and the incoming batch, and write the counts to one report."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)

    def check_incoming() -> DataFrame:
        parse_tasks = [
            partial(materialize, read_input_rows(dataset, table))
            for table in CORE_SCHEMAS
        ]
        return check_quality(
            CoreTables(*execute_in_parallel(spark, *parse_tasks)), "import", store
        )

    counts = execute_in_parallel(
        spark, partial(check_quality, dataset.core, "stored", store), check_incoming
    )
    return store.table("data_quality_report").replace(union_all(counts))
