"""Read landing folders as streams and backfill streaming jobs from archived tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger.session import run_concurrently
from starledger.sources.schemas import TableSchema
from starledger.sources.tables import Sources
from starledger.storage.files import move_if_present
from starledger.storage.scratch import create_scratch_folder


def landing_stream(
    spark: SparkSession, table: TableSchema, folder: str, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the schema of ``table``."""
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(folder)


def replay(
    sources: Sources,
    tables: Sequence[TableSchema],
    start_query: Callable[..., StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay archived ``tables`` in full through a streaming job, ordered by their first column.

    ``start_query`` receives one stream per table. Like a scheduled job, the query starts after
    each delivery lands and stops once it has caught up, so every delivery after the first is
    processed by restarting from the checkpoint.
    """
    spark = sources.spark
    staging_dirs = run_concurrently(
        spark,
        (
            partial(_write_delivery_folders, sources[t], t.key, deliveries)
            for t in tables
        ),
    )
    landing_dirs = [create_scratch_folder(spark, "landing") for _ in tables]
    for delivery_id in range(deliveries):
        for staging_dir, landing_dir in zip(staging_dirs, landing_dirs, strict=True):
            move_if_present(
                spark,
                f"{staging_dir}/delivery={delivery_id}",
                f"{landing_dir}/{delivery_id}",
            )
        start_query(
            *map(partial(landing_stream, spark), tables, landing_dirs)
        ).awaitTermination()


def _write_delivery_folders(rows: DataFrame, column: str, deliveries: int) -> str:
    """Write ``rows`` to one folder per delivery, split on approximate quantiles of ``column``."""
    bounds = rows.approxQuantile(
        column, [i / deliveries for i in range(1, deliveries)], 0.01
    )
    delivery_id = sum(
        (F.when(F.col(column) > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )
    staging_dir = f"{create_scratch_folder(rows.sparkSession, 'deliveries')}/waiting"
    rows.withColumn("delivery", delivery_id).write.parquet(
        staging_dir, partitionBy="delivery"
    )
    return staging_dir
