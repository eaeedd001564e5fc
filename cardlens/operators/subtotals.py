"""Cube aggregation: subtotals for every combination of dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, grouping_id, lit


def cube_with_grand_total(
    df: DataFrame, dimensions: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate numeric measures over a cube. The bits of the grouping id `gid` mark the rolled-up dimensions.

    Unlike `DataFrame.cube`, this returns a grand total row of zeros when the input is empty.
    """
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]
    cube = df.cube(*dimensions).agg(grouping_id().cast("int").alias("gid"), *agg_exprs)
    grand_total = df.sparkSession.range(1, numPartitions=1).select(
        lit(2 ** len(dimensions) - 1).alias("gid")
    )
    return (
        cube.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("gid", *dimensions)
        .agg(*[coalesce(F.max(name), lit(0)).alias(name) for name in measures])
    )
