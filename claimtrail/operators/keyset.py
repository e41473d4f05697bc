"""Filter or flag claim lines by membership in a large key set without shuffling the lines."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    contains,
    listagg,
    lit,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from claimtrail.functions import as_flag
from claimtrail.operators.skew import Lookup

BROADCAST_SETTING = "spark.claimtrail.lookup.maxBroadcastKeys"
# 128 MB of digests.
DEFAULT_MAX_BROADCAST_KEYS = 8_000_000

# A broadcast row costs several times a digest's size, so digests are packed one bucket per row.
_KEYS_PER_BUCKET = 16


class KeySet(Lookup):
    """The distinct rows of ``keys``, used to filter or flag claim lines.

    Patient ids are too long to broadcast, and claim lines are too wide to shuffle. Each key is
    therefore broadcast as a SHA-256 digest truncated to 128 bits, which avoids shuffling the lines.
    Falls back to a plain ``Lookup`` when the key count exceeds ``BROADCAST_SETTING`` or broadcast
    joins are disabled. In both cases, a key containing a null never matches.
    """

    def __init__(self, keys: DataFrame, stored: bool = False):
        super().__init__(keys, keys.columns, stored)

    @classmethod
    def of(cls, keys: "DataFrame | KeySet") -> "KeySet":
        return keys if isinstance(keys, cls) else cls(keys)

    def select(self, lines: DataFrame) -> DataFrame:
        """Return the lines whose key is in the set."""
        if not self._is_broadcast:
            return self.join(lines, "left_semi")
        return self.flag(lines, "_found").filter(col("_found") == 1).drop("_found")

    def flag(self, lines: DataFrame, flag_column: str) -> DataFrame:
        """Append ``flag_column`` to all lines: 1 if the line's key is in the set, else 0."""
        self._require_same_types(lines)
        lines = lines.drop(flag_column)
        if not self._is_broadcast:
            flagged = lines.join(
                self.facts.withColumn(flag_column, lit(1)), self.keys, "left"
            )
            return flagged.select(*lines.columns, flag_column).fillna({flag_column: 0})
        bucket = pmod(xxhash64(*self.keys), self.count // _KEYS_PER_BUCKET + 1)
        digest = self._digest()
        buckets = self.facts.groupBy(bucket.alias("_bucket")).agg(
            listagg(digest).alias("_held")
        )
        return (
            lines.join(broadcast(buckets), bucket == col("_bucket"), "left")
            .withColumn(flag_column, as_flag(contains("_held", digest)))
            .drop("_bucket", "_held")
        )

    @cached_property
    def _is_broadcast(self) -> bool:
        conf = self.facts.sparkSession.conf
        if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        return self.count <= int(
            conf.get(BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS))
        )

    def _digest(self) -> Column:
        key_columns = [col(key).cast("string") for key in self.keys]
        # Length-prefix each value so that ('ab', 'c') and ('a', 'bc') hash differently.
        parts = [
            concat(octet_length(c).cast("string"), lit(":"), c) for c in key_columns
        ]
        return unhex(substring(sha2(concat(*parts), 256), 1, 32))
