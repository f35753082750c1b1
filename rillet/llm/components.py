"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rillet.session import materialize

ROWS_PER_TASK = 200_000


def compact(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and then read by as many tasks as their number needs.

    For tables of a few numbers a row that many steps read: on a large cluster
    a few links would otherwise cost thousands of tasks and files.

    The planner's estimate of their size is dropped.  A checkpoint keeps it, and
    that of a join is the product of both sides: where passes join their own
    results, its digits multiply each time and soon fill the driver's memory.
    """
    counted, spark = Observation(), rows.sparkSession
    done = materialize(rows.observe(counted, F.count(F.lit(1)).alias("n")))
    unestimated = DataFrame(spark._jsparkSession.createDataFrame(done._jdf.javaRDD(), done._jdf.schema()), spark)
    return unestimated.coalesce(1 + counted.get["n"] // ROWS_PER_TASK)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node id) for each node of ``links`` (``a``, ``b``).

    Each pass points every node to its smallest neighbour, follows that
    pointer once more, and redraws the links between the nodes pointed to.
    Links inside a merged group vanish, so few passes are needed; the smallest
    id of a group always stays.  A hub with very many links costs one row per
    task in the aggregate, and the joins can be split by key.
    """
    links = compact(links.where("a != b").select("a", "b").distinct())
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("at"), F.least("a", "b").alias("to"))
        jump = compact(step.join(step.toDF("to", "root"), "to").select("at", "root"))
        labels = labels.join(jump.toDF("component", "root"), "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        redrawn = links.join(jump.toDF("a", "ra"), "a").join(jump.toDF("b", "rb"), "b")
        links = compact(redrawn.where("ra != rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
    return compact(labels)
