"""Join helpers that avoid shuffling wide rows when the other side is small enough to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, zeroifnull

from riskflow import workspace
from riskflow.workspace import broadcast_if_small, stage

# Sizes are measured in 8-byte values, so a 32-byte digest counts as four.
DIGEST_VALUES = 4


def materialize_lookup(df: DataFrame, values_per_row: Column | int) -> DataFrame:
    """Materialize a lookup table with one row per join key, and broadcast it if it is small.

    A large table is shuffled instead. Because it is then read directly from a scan, adaptive
    query execution (AQE) can split skewed keys on the other side across multiple tasks.
    """
    staged_df = stage(df)
    (value_count,) = staged_df.agg(zeroifnull(F.sum(lit(values_per_row)))).first()
    return broadcast_if_small(staged_df, value_count)


def deduplicate_by_digest(df: DataFrame, digest_stats_df: DataFrame) -> DataFrame:
    """Return one row for each ``digest`` flagged as ``wanted``.

    ``digest_stats_df`` has one row per digest in ``df``, with a ``copies`` count and a ``wanted``
    flag. If few digests are wanted, or few are unwanted or duplicated, only duplicate rows are
    shuffled. Otherwise all rows are shuffled once, after map-side deduplication.
    """
    is_wanted = col("wanted")
    is_duplicate = col("copies") > 1
    semi_join_count, anti_join_count = digest_stats_df.agg(
        count_if(is_wanted), count_if(~is_wanted | is_duplicate)
    ).first()

    def broadcast_join(condition: Column, how: str) -> DataFrame:
        return df.join(
            broadcast(digest_stats_df.filter(condition).select("digest")), "digest", how
        )

    if (
        min(semi_join_count, anti_join_count) * DIGEST_VALUES
        > workspace.MAX_BROADCAST_VALUES
    ):
        digests_df = digest_stats_df.filter(is_wanted).select("digest").hint("merge")
        return df.dropDuplicates(["digest"]).join(digests_df, "digest", "left_semi")
    if semi_join_count <= anti_join_count:
        unique_df = broadcast_join(is_wanted & ~is_duplicate, "left_semi")
    else:
        unique_df = broadcast_join(~is_wanted | is_duplicate, "left_anti")
    return unique_df.unionByName(
        broadcast_join(is_wanted & is_duplicate, "left_semi").dropDuplicates(["digest"])
    )
