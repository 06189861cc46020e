from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starledger.storage.releases import Release

N_ROWS = 100_000


def publish_fact(spark, folder, *columns):
    draft = Release.open(spark, folder).draft()
    df = spark.range(0, N_ROWS, numPartitions=1).selectExpr(*columns, "1 AS month_key")
    draft.replace("fact", df, partition_by="month_key")
    return draft.publish().read("fact")


def test_monotonic_keys_compress_to_under_two_bits_per_row(spark, folder):
    fact_df = publish_fact(spark, folder, "id AS fact_key", "id div 3 AS order_id")
    assert sorted(fact_df.collect()) == [(key, key // 3, 1) for key in range(N_ROWS)]

    (file,) = Path(folder).rglob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert all(row_group.column(i).total_compressed_size < N_ROWS / 4 for i in range(2))


def test_reads_decimals_when_filter_skips_pages_of_long_strings(spark, folder):
    status_expr = "if(id < 88500, repeat('x', 700) || id, 'completed') AS status"
    fact_df = publish_fact(
        spark, folder, "CAST(id AS decimal(38,6)) AS amount", status_expr
    )
    (total,) = fact_df.filter("status = 'completed'").agg(F.sum("amount")).first()
    assert total == sum(range(88_500, N_ROWS))
