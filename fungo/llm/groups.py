"""Join group aggregates back onto their rows when the grouping key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.operators.lookup import join_lookup
from fungo.sources.workspace import materialize


def with_group_facts(df: DataFrame, agg_df: DataFrame) -> DataFrame:
    """Inner-join ``agg_df``, whose first column is the join key and whose last column must be non-null.

    Spark cannot split a skewed join that directly follows an aggregation on the same key, and a window function would
    also shuffle each group into one partition. Materializing the aggregate and using a lookup join leaves the rows
    of a hot key in their existing partitions.
    """
    return join_lookup(df, materialize(agg_df), agg_df.columns[:1]).where(
        F.col(agg_df.columns[-1]).isNotNull()
    )
