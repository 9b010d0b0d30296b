"""Prefix filtering for set-similarity joins in dense LSH regions, with no false negatives.

Shingles are ordered globally, rarest first. Two sets have no overlap before their first common
shingle, so their suffix lengths from that point bound the overlap. Only a set's prefix (its rarest
shingles) can therefore produce candidates, and a set with enough unique shingles produces none.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.operators.joins import skew_join
from tableprep.session import materialize

# If more sets than this share a prefix shingle, bridge their groups instead of enumerating pairs.
PAIRED_SETS = 16


def _prefix_shingles(members: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix shingles, with the maximum size (``reach``) of a match at each."""
    exploded = members.selectExpr("id", "explode(shingles) AS shingle")
    shared_counts = materialize(exploded.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
    max_size_sql = (
        f"({100 + min_percent}L * remaining) DIV {min_percent} - size AS reach"
    )
    return (
        skew_join(exploded, shared_counts, ["shingle"], "inner")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .join(members.select("id", "group", "size"), "id")
        .filter(f"100L * remaining >= {min_percent} * size")
        .selectExpr("shingle", "id", "group", "size", max_size_sql)
    )


def find_candidate_edges(
    members: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate set pairs and group bridge edges for ``(id, group, size, shingles)`` rows.

    Both have the schema ``(id, other)``. Any two similar sets in different groups either form a
    candidate pair or belong to groups connected by bridge edges.
    """
    prefixes = materialize(_prefix_shingles(members, min_percent))
    # The smaller set of a similar pair has reach >= the other's size, so its own size <= reach too.
    shingle_stats = materialize(
        prefixes.groupBy("shingle")
        .agg(
            F.expr("count(*) AS sets"),
            F.expr("min(group) != max(group) AS mixed"),
            F.expr("min(group) FILTER (WHERE size <= reach) AS hub"),
            F.expr("min(size) FILTER (WHERE size <= reach) AS least_size"),
            F.expr("max(reach) FILTER (WHERE size <= reach) AS most_reach"),
        )
        .filter("mixed AND hub IS NOT NULL")
    )
    matches = skew_join(prefixes, shingle_stats, ["shingle"], "inner")
    matches = materialize(matches.filter("least_size <= reach AND size <= most_reach"))

    rare = matches.filter(F.col("sets") <= PAIRED_SETS)
    frequent = matches.filter(F.col("sets") > PAIRED_SETS)
    pairs = (
        rare.alias("a")
        .join(rare.alias("b"), "shingle")
        .filter("a.group > b.group AND a.size <= b.reach AND b.size <= a.reach")
        .selectExpr("a.id", "b.id AS other")
    )
    bridges = frequent.filter("group != hub").selectExpr("group AS id", "hub AS other")
    return pairs.distinct(), bridges.distinct()
