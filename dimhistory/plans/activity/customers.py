"""Monthly SCD2 customer history derived from orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import first_day_of_month, to_month_index
from dimhistory.operators.periods import last_period
from dimhistory.operators.scd2 import scd2_from_states
from dimhistory.sources.inputs import ORDERS
from dimhistory.specs import Scd2Spec

CUSTOMER_HISTORY = Scd2Spec(
    keys=("o_custkey",), period="month", tracked=("priority", "is_active")
)


def customer_monthly_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly SCD2 history tracking whether each customer ordered and their latest order's priority."""
    orders = (
        ORDERS.read(spark, data_dir)
        .filter("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
        .withColumn("month", to_month_index(F.col("o_orderdate")))
    )
    states = orders.groupBy("o_custkey", "month").agg(
        F.max_by("o_orderpriority", F.struct("o_orderdate", "o_orderkey")).alias(
            "priority"
        )
    )
    versions = scd2_from_states(
        states,
        CUSTOMER_HISTORY,
        "month",
        "is_active",
        as_of=last_period(orders, "month"),
    )
    return versions.select(
        "o_custkey",
        first_day_of_month(F.col(CUSTOMER_HISTORY.start)).alias("start_month"),
        first_day_of_month(F.col(CUSTOMER_HISTORY.end)).alias("end_month"),
        "priority",
        "is_active",
    )
