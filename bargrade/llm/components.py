"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargrade.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a``, ``b``); a component is named by its smallest id.

    In each round, every component joins the smallest one next to it, and that one's own choice.
    Links inside a component are dropped, so the graph shrinks until none is left. Each round's
    tables are written to the shared folder. A checkpoint would carry the size estimates of all earlier
    joins into the next plan, and these multiply.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(links.where("a != b").select("a", "b"), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    found = both.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id"))
    turn = 0
    while not both.isEmpty():
        chosen = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), f"chosen-{turn}")
        after = chosen.select(F.col("a").alias("to"), F.col("to").alias("next"))
        moves = stored(chosen.join(after, "to").select(F.col("a").alias("component"), "next"), f"moves-{turn}")
        found = stored(found.join(moves, "component", "left")
                       .select("id", F.coalesce("next", "component").alias("component")), f"found-{turn}")
        both = stored(both.join(moves.toDF("a", "new_a"), "a").join(moves.toDF("b", "new_b"), "b")
                      .where("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(),
                      f"both-{turn}")
        turn += 1
    return found
