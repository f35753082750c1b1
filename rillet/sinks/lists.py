"""Lists that grow at the head, one push of elements per micro-batch.

A batch's elements are written first, numbered on from the stored head
position.  The new head position is then stored under the batch number, which
commits the push: elements of a batch without one don't count.  A batch that is
repeated after its commit changes nothing, one that failed before it is written
anew from the same position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rillet.operators.ordered import plan_buckets, prefix_aggregate
from rillet.session import materialize

HEADS = "batch long, start long, head long"


def stored_heads(spark: SparkSession, path: str) -> DataFrame:
    """The committed pushes: batch number, and head position before and after."""
    try:
        return spark.read.schema(HEADS).json(f"{path.rstrip('/')}/heads/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], HEADS)


def push_batch(elements: DataFrame, order: list[str], path: str, batch: int, target_rows: int = 1 << 20) -> None:
    """Push ``elements`` (column ``value``) in ``order``, the last one ending up at the head.

    ``order`` is a total order whose first column is an integer.
    """
    spark, path = elements.sparkSession, path.rstrip("/")
    heads = stored_heads(spark, path)
    done, start = heads.agg(F.max((F.col("batch") == batch).cast("int")), F.max("head")).first()
    if done:
        return
    start = start or 0
    elements = materialize(elements.select(*order, "value"))
    buckets = plan_buckets(elements, order[0], target_rows)
    placed = prefix_aggregate(elements, [], order, buckets, {"nth": ("count", F.lit(1))})
    placed.select((F.col("nth") + start).alias("position"), "value").write.mode("overwrite").parquet(f"{path}/elements/batch={batch}")
    head = spark.createDataFrame([(batch, start, start + elements.count())], HEADS)
    head.coalesce(1).write.mode("overwrite").json(f"{path}/heads/{batch:012d}")


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """The list's elements with their ``index`` from the head."""
    heads = stored_heads(spark, path)
    length = heads.agg(F.max("head")).first()[0]
    if not length:
        return spark.createDataFrame([], "index long, value string")
    elements = spark.read.parquet(f"{path.rstrip('/')}/elements").join(heads, "batch", "left_semi")
    return elements.select((F.lit(length - 1) - F.col("position")).alias("index"), "value")
