"""Latest-version-wins upserts keyed by a business key.

The winner per key is a ``max_by`` aggregate, which Spark computes partially
on each task before the shuffle, so a key repeated across a third of the
extract still reduces to one row per task. Applying winners to a target is an
anti-join on the winners' keys plus a union -- no row of the target passes
through the driver or a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Which delivered copy of a key is the latest: later arrival, then later
# batch, then larger line number.
DELIVERY_ORDER = ("received_at", "batch_no", "row_id")


def latest_per_key(rows: DataFrame, key: str, values: list[str],
                   order: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """One row per non-NULL ``key``: ``values`` of the copy greatest by ``order``."""
    version = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), version)
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(winner.alias("_winner")).select(key, *[f"_winner.{c}" for c in values]))


def apply_upsert(target: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in ``winners`` (exactly as stored), plus the winners."""
    kept = target.join(winners.select(key), key, "left_anti").select(*target.columns)
    return kept.unionByName(winners.select(*target.columns))


def key_overlap(source_keys: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """One row: keys_updated (distinct source keys in target), keys_inserted (the others)."""
    present = target.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_in", F.lit(1))
    flagged = source_keys.select(key).distinct().hint("shuffle_hash").join(present, key, "left")
    return flagged.agg(
        F.count_if(F.col("_in").isNotNull()).alias("keys_updated"),
        F.count_if(F.col("_in").isNull()).alias("keys_inserted"),
    )
