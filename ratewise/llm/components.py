"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import materialize, release


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node ``a`` below the smallest among them and itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(smallest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``, in any order and with
    repeats.  Returns ``node, component`` for nodes with a link; without
    links it returns no rows.  Minima combine before each shuffle, and each
    step's table replaces the one before, so neither a hub with very many
    links nor a long chain needs a large task.
    """
    edge = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = materialize(edge(links), "links")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(_hang(both, True).distinct(), "links")
        following = materialize(_hang(edge(large), False).distinct(), "links")
        release(current, large)
        current = following
