"""Warehouse maintenance: list stored tables and roll back a load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from hirelake.operators.relational import union_labelled
from hirelake.plans.parallel import run_concurrently
from hirelake.schemas import LAYERS
from hirelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def list_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's ``layer``, ``table_name``, ``row_count`` and source snapshot date (``as_of``).

    Only file footers and manifests are read, so no data is scanned.
    """

    def describe_layer(layer: str, tables: list[str]) -> DataFrame:
        as_of_pairs = (
            (lit(table), lit(warehouse.manifest(layer, table).as_of).cast("date"))
            for table in tables
        )
        as_of = create_map(*(entry for pair in as_of_pairs for entry in pair))[
            col("table_name")
        ]
        return warehouse.census(layer, tables).withColumn("as_of", as_of)

    tables_by_layer = {
        layer: [table for table in LAYERS[layer] if warehouse.exists(layer, table)]
        for layer in LAYERS
    }
    if not any(tables_by_layer.values()):
        raise FileNotFoundError(f"{warehouse.root} has not been loaded")
    return union_labelled(
        {
            layer: describe_layer(layer, tables)
            for layer, tables in tables_by_layer.items()
            if tables
        },
        "layer",
    )


def restore(warehouse: Warehouse, commit_id: str) -> list[str]:
    """Restore the tables replaced by ``commit_id`` with their original as-of dates, and return their names.

    The tables are copied in a single new commit, so history is preserved and the restore can itself be rolled back.
    """
    if commit_id not in (history := warehouse.superseded()):
        raise ValueError(
            f"{warehouse.root} keeps no tables that were replaced by {commit_id}"
        )
    snapshot = warehouse.replaced_by(commit_id)
    with warehouse.transaction() as txn:

        def restore_table(name: str) -> None:
            layer, table = name.split("/")
            with txn.transaction(snapshot.manifest(layer, table).as_of) as table_txn:
                table_txn.replace(layer, table, snapshot.read(layer, table))

        run_concurrently(warehouse.spark, history[commit_id], restore_table)
    log.info("restored %s", ", ".join(history[commit_id]))
    return history[commit_id]
