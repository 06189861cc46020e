from pyspark.sql import functions as F

from starledger import Warehouse
from starledger.plans.layout import DIM_CUSTOMER, FACT_SALES
from starledger.quality.integrity import key_violations
from tests.scale.support import N_LINES
from tests.test_costs import measure_stages


def test_validates_foreign_keys_without_shuffling_them(large, loaded):
    """Deliberately corrupt the warehouse with a null key, two missing customers and a duplicate."""
    fact_key = F.col(FACT_SALES.key)
    fact_df = loaded.table(FACT_SALES.name).withColumn(
        DIM_CUSTOMER.key, F.nullif(fact_key, F.lit(9))
    )
    customer_key = F.explode(
        F.array_append(F.sequence(F.lit(3).cast("long"), F.lit(N_LINES)), 5)
    )
    customers_df = (
        loaded.table(DIM_CUSTOMER.name)
        .limit(1)
        .withColumn(DIM_CUSTOMER.key, customer_key)
    )
    draft = loaded.release.draft()
    draft.replace(FACT_SALES.name, fact_df)
    draft.replace(DIM_CUSTOMER.name, customers_df)
    expected = key_violations(Warehouse(draft.publish())).collect()

    with measure_stages(large.spark) as metrics:
        actual = key_violations(Warehouse.open(large.spark, loaded.folder)).collect()
    assert sorted(actual) == sorted(expected)
    assert (FACT_SALES.name, DIM_CUSTOMER.key, "resolves", fact_df.count(), 3) in actual
    assert metrics.shuffled < N_LINES
