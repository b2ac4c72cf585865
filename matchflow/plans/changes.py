"""What each landed version of a match changes in the keyed ball table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators import flatten
from matchflow.operators.validate import valid_documents
from matchflow.schema import TYPED_COLUMNS
from matchflow.sources.landing import arrivals

KEY = TYPED_COLUMNS[:4]
VALUES = TYPED_COLUMNS[4:]


def ball_table_changes(listing: DataFrame) -> DataFrame:
    """Rows inserted, deleted and updated (before and after) by each valid version of each match.

    Every row takes part twice: as new in its own version, and as old in the version after it. Grouping by
    key and version then puts the two states of a ball side by side without a join.
    """
    in_order = Window.partitionBy("match_id").orderBy("landed_at")
    versions = valid_documents(arrivals(listing)).withColumn("following", F.lead(F.struct("landed_at")).over(in_order))
    rows = flatten.to_typed(flatten.deliveries(versions, carry=("landed_at", "following")), extra=("landed_at", "following"))
    part = lambda at, new: F.struct(at.alias("version_landed_at"), F.lit(new).alias("new"))
    parts = F.when(F.col("following").isNull(), F.array(part(F.col("landed_at"), True))).otherwise(
        F.array(part(F.col("landed_at"), True), part(F.col("following.landed_at"), False)))
    states = rows.select(*KEY, F.struct(*VALUES).alias("row"), F.explode(parts).alias("p")).groupBy(*KEY, "p.version_landed_at").agg(
        F.max(F.when(~F.col("p.new"), F.col("row"))).alias("old"), F.max(F.when(F.col("p.new"), F.col("row"))).alias("new"))
    change = lambda row, kind: F.struct(F.col(row).alias("row"), F.lit(kind).alias("change"))
    changes = (F.when(F.col("old").isNull(), F.array(change("new", "insert")))
               .when(F.col("new").isNull(), F.array(change("old", "delete")))
               .when(~F.col("old").eqNullSafe(F.col("new")), F.array(change("old", "update_before"), change("new", "update_after"))))
    return states.select(*KEY, "version_landed_at", F.explode(changes).alias("c")).select(*KEY, "c.row.*", "c.change", "version_landed_at")
