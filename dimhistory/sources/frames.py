"""DataFrame helpers for schemas declared as a mapping from column names to Spark SQL types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_schema_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the schema's columns by name and cast those whose type differs."""
    actual_dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if actual_dtypes.get(name) == dtype
                else f"CAST(`{name}` AS {dtype}) AS `{name}`"
            )
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small report DataFrame from literals, so no Python worker is needed."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = [
        F.struct(
            *(
                F.lit(value).cast(dtype).alias(name)
                for value, (name, dtype) in zip(row, schema.items())
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
