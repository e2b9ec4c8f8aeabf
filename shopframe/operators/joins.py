"""Joins that keep every row of a small side against a large, skewed side.

``left LEFT JOIN right`` keeps every left row. When ``right`` is the large
side and one key holds a big share of its rows, adaptive execution cannot
split that key's partition: a left outer join may only split its left side.
``preserving_join`` computes the same rows as

    left INNER JOIN right                 -- both sides splittable on skew
    UNION ALL
    left rows whose key matches no right row, padded with NULLs

where the unmatched rows come from an anti-join against the distinct keys
of ``right`` only (``right_keys``, typically a cheap projection of an input
table), so the large side is not computed twice.

Both joins keep the narrow side of a partition in a hash table, the rows of
``left`` or the distinct keys, and let the other rows pass by it. A sort would
hold all rows of a partition in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preserving_join(left: DataFrame, right: DataFrame, key: str,
                    right_keys: DataFrame | None = None) -> DataFrame:
    """Rows of ``left LEFT JOIN right USING (key)``, skew-safe on ``right``.

    ``right_keys`` must hold exactly the key values present in ``right``
    (it defaults to ``right`` itself). Output columns: left's, then right's
    other columns.
    """
    extra = [c for c in right.columns if c != key]
    keys = (right_keys if right_keys is not None else right).select(key).where(
        F.col(key).isNotNull()).distinct()
    matched = left.hint("shuffle_hash").join(right, key, "inner").select(*left.columns, *extra)
    types = dict(right.dtypes)
    unmatched = left.join(keys.hint("shuffle_hash"), key, "left_anti").select(
        *left.columns, *[F.lit(None).cast(types[c]).alias(c) for c in extra]
    )
    return matched.unionByName(unmatched)
