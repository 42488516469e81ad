"""Export shipments, with the manifest partitioned so each shipping service gets only its own::

<output_dir>/manifest/service=<name>/*.parquet
<output_dir>/held/*.parquet
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
)

from stockturn.operators.allocation import allocate
from stockturn.operators.shipments import build_shipments
from stockturn.policy import DEFAULT_POLICY, Policy
from stockturn.sources.scratch import materialize, scratch_scope
from stockturn.sources.tables import Tables


def dispatch(
    tables: Tables, output_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write shipments for the orders the next run will fulfil to a new directory, and return them.

    Warehouse tables are not modified. The manifest is written last, so its `_SUCCESS` marker means
    both outputs are complete.
    """
    with scratch_scope():
        shipments = materialize(
            build_shipments(allocate(tables, policy).decisions, tables)
        )
        shipments.where("held").write.parquet(f"{output_dir}/held")
        shippable = shipments.where("NOT held").withColumn(
            "service", _safe_folder_name(col("ship_service"))
        )
        writer = shippable.hint("rebalance", "service").write.partitionBy("service")
        writer.parquet(f"{output_dir}/manifest")
    reader = shipments.sparkSession.read.schema(shipments.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(f"{output_dir}/manifest", f"{output_dir}/held")


def read_manifest(spark: SparkSession, output_dir: str, ship_service: str) -> DataFrame:
    """Read one shipping service's shipments. Partition pruning skips other services' files."""
    schema = spark.read.parquet(f"{output_dir}/held").schema.add("service", "string")
    manifest = spark.read.schema(schema).parquet(f"{output_dir}/manifest")
    return manifest.where(col("service") == _safe_folder_name(lit(ship_service))).drop(
        "service"
    )


def _safe_folder_name(service: Column) -> Column:
    """Build a filesystem-safe name. A hash suffix prevents collisions between similar names."""
    slug = lower(regexp_replace(substring(service, 1, 50), "[^A-Za-z0-9]+", "_"))
    return concat_ws("-", slug, substring(sha2(service, 256), 1, 16))
