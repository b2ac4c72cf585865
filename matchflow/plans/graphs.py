"""Graph analyses of the teams that played each other, as iterative DataFrame jobs.

Each iteration is a join plus a group-by over the edge list; after every iteration the new
vertex table is checkpointed to the session's checkpoint folder, so lineage stays one step long
and a lost executor only costs the current step. The driver loop runs once per iteration (the
logarithm of the longest chain for components, until convergence for ratings), never once per row.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.checkpoints import checkpoint_dir


def team_nodes(header: DataFrame) -> DataFrame:
    """Distinct team names listed as team_1 or team_2."""
    teams = header.select(F.explode(F.array("team_1", "team_2")).alias("team"))
    return teams.where(F.col("team").isNotNull()).distinct()


def team_groups(header: DataFrame) -> DataFrame:
    """Connected components of the played-against graph, each named by its least team name.

    Every team starts labelled with its own name. It then takes the least label among itself and its
    neighbours, and the label that its label's own team has, until no label changes. Taking the label's
    label doubles the distance covered, so the number of rounds grows with the logarithm of a chain's length.
    """
    spark = header.sparkSession
    checkpoint_dir(spark)
    pairs = header.where(F.col("team_1").isNotNull() & F.col("team_2").isNotNull()).select(
        F.col("team_1").alias("src"), F.col("team_2").alias("dst")
    )
    edges = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = edges.where(F.col("src") != F.col("dst")).checkpoint()
    labels = team_nodes(header).select("team", F.col("team").alias("label")).checkpoint()
    changed = True
    while changed:
        offered = edges.join(labels, edges.src == labels.team).select(
            F.col("dst").alias("team"), F.col("label").alias("offer")
        )
        best = offered.groupBy("team").agg(F.min("offer").alias("offer"))
        nearer = labels.join(best, "team", "left").select(
            "team", F.least("label", F.coalesce("offer", "label")).alias("nearer"), F.col("label").alias("previous")
        ).checkpoint()
        of_label = nearer.select(F.col("team").alias("nearer"), F.col("nearer").alias("label"))
        updated = nearer.join(of_label, "nearer").select("team", "label", "previous").checkpoint()
        changed = updated.where(F.col("label") != F.col("previous")).limit(1).count() > 0
        labels = updated.select("team", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("team", F.col("label").alias("group_name"), "group_size")


def result_edges(header: DataFrame) -> DataFrame:
    """Loser → winner edges weighted by the number of such results."""
    decided = header.where(
        F.col("winned_by").isNotNull()
        & ((F.col("winner_team") == F.col("team_1")) | (F.col("winner_team") == F.col("team_2")))
    )
    loser = F.when(F.col("winner_team") == F.col("team_1"), F.col("team_2")).otherwise(F.col("team_1"))
    return (
        decided.select(loser.alias("src"), F.col("winner_team").alias("dst"))
        .where(F.col("src").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def team_ratings(
    header: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of teams over loser → winner edges: wins over strong teams weigh more.

    rating(t) = (1 - d) / n + d * (sum over u→t of rating(u) * w(u,t) / out(u) + dangling / n),
    where `dangling` is the total rating of teams without out-edges; ratings sum to 1.

    With teleport and dangling mass both spread evenly, this rating is the fixed point x of
    x(t) = (1 - d) / n + d * sum over u→t of x(u) * w(u,t) / out(u), divided by its total. So each
    iteration is one join and one group-by with no global sum, and one sum normalises at the
    end. Iterates until the L1 change of x falls below `tolerance`, checked every `check_every`
    iterations.
    """
    spark = header.sparkSession
    checkpoint_dir(spark)
    # One small row per match, parsed once and shared by the node and edge tables.
    header = header.select("team_1", "team_2", "winner_team", "winned_by").checkpoint()
    nodes = team_nodes(header).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rating", F.lit(0.0))
    edges = result_edges(header)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")).checkpoint()
    ranks = nodes.select("team", F.lit(1.0 / n).alias("rating")).checkpoint()
    for iteration in itertools.count(1):
        received = (
            edges.join(ranks.select(F.col("team").alias("src"), "rating"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rating") * F.col("share")).alias("received"))
        )
        updated = (
            ranks.join(received, ranks.team == received.dst, "left")
            .select(
                "team",
                (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("rating"),
                F.col("rating").alias("previous"),
            )
            .checkpoint()
        )
        ranks = updated.select("team", "rating")
        if iteration % check_every == 0:
            change = updated.agg(F.sum(F.abs(F.col("rating") - F.col("previous")))).first()[0]
            if change is None or change < tolerance:
                break
    total = ranks.agg(F.sum("rating")).first()[0]
    return ranks.select("team", (F.col("rating") / F.lit(total)).alias("rating"))
