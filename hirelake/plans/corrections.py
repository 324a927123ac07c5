"""Publish a corrected table together with its change log."""

import logging

from pyspark.sql import Column, DataFrame

from hirelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_corrections(
    df: DataFrame,
    table_name: str,
    changed: Column | str,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish and return ``df`` in the ``corrections`` layer, also writing ``changed`` rows to ``<table_name>_log``.

    The change log is a table because it grows with the data. Without a warehouse, both go to shared scratch space.
    """
    warehouse = warehouse or Warehouse.in_scratch(df.sparkSession)
    published_df = warehouse.publish("corrections", table_name, df)
    warehouse.replace("corrections", f"{table_name}_log", published_df.filter(changed))
    log.info(
        "changes to %s logged in %s",
        table_name,
        warehouse.path("corrections", f"{table_name}_log"),
    )
    return published_df
