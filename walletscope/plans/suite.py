"""Run the sixteen wallet reports as one resumable job.

Each report is written to its own output folder and committed with its row
count. A rerun after a stop skips committed reports (same inputs) and runs the
rest, so the final outputs equal those of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from walletscope.plans.reports import REPORTS
from walletscope.session import work_path
from walletscope.sources.outputs import committed, input_fingerprint, write_attempt
from walletscope.sources.tables import load_wallet_tables

MANIFEST_SCHEMA = T.StructType([T.StructField("report", T.StringType()),
                                T.StructField("row_count", T.LongType())])


def run_report_suite(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     reports: dict | None = None) -> DataFrame:
    """Write every report under ``output_dir`` and return the manifest (report, row_count).

    Without ``output_dir`` a folder under the shared working folder, named after
    the inputs, is used, so reruns on the same inputs resume.
    """
    # Reports share their bases (2019 payer profiles, Billing rows, ...) within one run.
    tables = load_wallet_tables(spark, tables_dir).reuse_bases()
    fp = input_fingerprint(tables.fact_2019, input_fingerprint(tables.fact_2020),
                           input_fingerprint(tables.scenario))
    root = output_dir or work_path(spark, "report_suite", fp)
    manifest = []
    for name, job in (reports or REPORTS).items():
        marker = committed(spark, root, name, fp)
        if marker is None:
            marker = write_attempt(job.on_tables(tables), root, name, fp)
        manifest.append((name, marker["row_count"]))
    # The manifest is one row per report, built from the commit markers.
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all sixteen reports over ``tables_dir``; returns the manifest."""
    return run_report_suite(spark, tables_dir)
