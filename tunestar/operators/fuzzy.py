"""Nearest strings within a small edit distance, without comparing all pairs.

Two strings within k edits share a string obtained from each by deleting at
most k characters. Candidates are the pairs sharing such a deletion variant;
only they get an exact Levenshtein distance.

Variants are generated with ``explode(sequence(...))`` over deletion
positions, which runs in generated code. Their number grows with the square
of the string length, so the distinct strings are first spread over a fixed
number of partitions (adaptive execution would otherwise merge the small
distinct set into one task before this expansion). The planner sizes an
``explode`` by its input, so it would take the variant sets for broadcast
candidates; the variant join is therefore hinted to a sort-merge join, which
also lets adaptive execution split hot variants. Only short hashes of the
variant and of the string travel through that join. Texts that share a hash by
chance only add candidates; the strings are attached to the distinct candidate
pairs after, and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the hashes that are shuffled: a billion variants on each side give about a million chance matches.
HASH_BITS = 40


def short_hash(text: str):
    return F.xxhash64(text).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def _two_deletions(df: DataFrame, text: str) -> DataFrame:
    """Rows of ``df`` with ``_v``: the text with up to two characters deleted.

    Positions are 1-based; i = 0 means no first deletion and j = 0 no
    deletion at all, so (0, 0) is the text itself, (0, j) deletes j, and
    (i, j) with i < j deletes both.
    """
    s = F.col(text)
    n = F.length(s)
    with_i = df.withColumn("_i", F.explode(F.sequence(F.lit(0), n)))
    with_j = with_i.withColumn("_j", F.explode(F.sequence(F.col("_i"), n)))
    i, j = F.col("_i"), F.col("_j")
    kept = with_j.where((j > i) | (j == 0))
    variant = F.when(j == 0, s).otherwise(F.concat(
        F.when(i > 0, F.substr(s, F.lit(1), i - 1)).otherwise(F.lit("")),
        F.substr(s, i + 1, j - i - 1),
        F.substr(s, j + 1)))
    return kept.withColumn("_v", variant).drop("_i", "_j")


def _one_deletion(df: DataFrame, text: str) -> DataFrame:
    s = F.col(text)
    with_j = df.withColumn("_j", F.explode(F.sequence(F.lit(0), F.length(s))))
    j = F.col("_j")
    variant = F.when(j == 0, s).otherwise(F.concat(F.substr(s, F.lit(1), j - 1), F.substr(s, j + 1)))
    return with_j.withColumn("_v", variant).drop("_j")


def deletion_variants(df: DataFrame, text: str, k: int) -> DataFrame:
    """Rows of ``df`` with ``_v``, each way of deleting up to ``k`` characters
    (k is 1 or 2) from ``text``. Repeated letters give repeated variants."""
    if k == 1:
        return _one_deletion(df, text)
    if k == 2:
        return _two_deletions(df, text)
    raise ValueError("edit distance bound must be 1 or 2")


def hashed_variants(df: DataFrame, text: str, k: int) -> DataFrame:
    """``_v``, the hash of each variant of ``text``, with ``_id``, the hash of the text."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.select(text, short_hash(text).alias("_id")).repartition(parts, text)
    return deletion_variants(spread, text, k).select(short_hash("_v").alias("_v"), "_id")


def nearest_within(queries: DataFrame, q_key: str, q_norm: str, targets: DataFrame, t_key: str, t_norm: str,
                   max_distance: int) -> DataFrame:
    """For each query, the target at the smallest edit distance between
    normal forms (at most ``max_distance``), ties to the smallest target key.

    Returns q_key, t_key and ``distance`` for queries with a match.
    """
    q = queries.select(F.col(q_norm).alias("_q")).distinct()
    # Targets with one normal form are equally far from everything, so the smallest stands for all.
    t = targets.where(F.col(t_key).isNotNull()).groupBy(F.col(t_norm).alias("_t")).agg(F.min(t_key).alias(t_key))
    keys = (hashed_variants(q, "_q", max_distance).withColumnRenamed("_id", "_qid")
            .join(hashed_variants(t, "_t", max_distance).withColumnRenamed("_id", "_tid").hint("merge"), "_v")
            .select("_qid", "_tid").distinct())
    pairs = keys.join(q.withColumn("_qid", short_hash("_q")), "_qid").join(t.withColumn("_tid", short_hash("_t")), "_tid")
    near = (pairs.where(F.abs(F.length("_q") - F.length("_t")) <= max_distance)
            .withColumn("distance", F.levenshtein(F.col("_q"), F.col("_t"), max_distance))
            .where((F.col("distance") >= 0) & (F.col("distance") <= max_distance)))
    best = near.groupBy("_q").agg(F.min(F.struct("distance", t_key)).alias("_b"))
    return (queries.join(best, F.col(q_norm) == F.col("_q")).groupBy(q_key).agg(F.min("_b").alias("_b"))
            .select(q_key, F.col(f"_b.{t_key}").alias(t_key), F.col("_b.distance").cast("int").alias("distance")))
