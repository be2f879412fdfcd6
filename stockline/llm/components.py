"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component).

    ``links`` has two columns of long node ids; direction, repeats and nulls
    do not matter.  The smallest node of a component is left out (it is its
    own component).  Links are re-hung in turns: every node hands its larger
    neighbours to the smallest one it knows, then its smaller neighbours;
    after a number of turns that grows with the logarithm of the longest
    chain, each component is a star.  Each turn is a minimum per node
    and a join back to it, so a node with very many links is spread over tasks.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    links = links.toDF("a", "b").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(a != b).distinct()
    links = stored(links, "links")
    state = None
    while True:
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("to").alias("component"))
        # larger neighbours go to the smallest known node
        both = links.unionAll(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        hung = (both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
                .where("node != to").distinct())
        # then each node and its smaller neighbours
        low = hung.groupBy("node").agg(F.min("to").alias("low"))
        rest = hung.join(low, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = stored(low.select("node", F.col("low").alias("to")).unionAll(rest).distinct(), "links")
