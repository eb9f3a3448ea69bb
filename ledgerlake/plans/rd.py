"""The ``rd`` layer: product refresh, deal appends and deal backfills."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.catalog import Layers
from ledgerlake.plans.extracts import DEAL_INFO_SPEC, PRODUCT_SPEC, bind_text, require_clean, scan_files
from ledgerlake.plans.loads import append_records, refresh_table
from ledgerlake.sources.records import ExtractScan


def refresh_products(spark: SparkSession, path: str, table: str) -> int:
    """Replace the product table with the Windows-1251 product extract at ``path``."""
    return refresh_table(spark, scan_files(spark, path, PRODUCT_SPEC.dialect), PRODUCT_SPEC, table)


def append_deal_scan(spark: SparkSession, scan: ExtractScan, table: str, skip_failed: bool = False) -> tuple[int, bool]:
    """Append the deal records of ``scan`` to ``table`` (created if missing).

    With ``skip_failed`` malformed files are left out (see ``scan.failures``);
    otherwise any malformed file fails the append before it adds a row.
    """
    records = scan.for_columns(DEAL_INFO_SPEC.columns).good_records() if skip_failed else require_clean(scan)
    return append_records(spark, bind_text(records, DEAL_INFO_SPEC.columns), DEAL_INFO_SPEC, table)


def append_deals(spark: SparkSession, paths: str | Sequence[str], table: str) -> tuple[int, bool]:
    """Append deal extract files (a file, a folder of daily files or a list) to
    ``table`` in one write; every file's rows are added once per run, with no
    deduplication."""
    return append_deal_scan(spark, scan_files(spark, paths, DEAL_INFO_SPEC.dialect), table)


def load_rd_layer(spark: SparkSession, product_path: str, deal_path: str, layers: Layers) -> DataFrame:
    """Refresh ``rd.product`` and append to ``rd.deal_info`` as two independent tasks.

    Returns table_name, rows_in_target, error per target; a failed task leaves its
    target as it was and does not affect the other.
    """
    product_table = layers.table("rd", "product")
    deal_table = layers.table("rd", "deal_info")
    tasks = {
        "rd.product": (product_table, lambda: refresh_products(spark, product_path, product_table)),
        "rd.deal_info": (deal_table, lambda: append_deals(spark, deal_path, deal_table)),
    }

    def run(item):
        name, (table, task) = item
        try:
            task()
            return name, table, None
        except Exception as exc:  # one task failing must not stop the other
            return name, table, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=2) as pool:
        outcomes = list(pool.map(run, tasks.items()))
    rows = []
    for name, table, error in outcomes:
        count = spark.table(table).count() if spark.catalog.tableExists(table) else None
        rows.append((name, count, error))
    return spark.createDataFrame(rows, "table_name string, rows_in_target bigint, error string")
