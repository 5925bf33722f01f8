"""Hash-based surrogate keys that need no sequence or lookup.

An id is the 64-bit hash of the natural key, so it is deterministic and each table can compute it independently.
With billions of keys, a few hash collisions occur. The dimension table then assigns the later key a fallback hash,
and only these few exceptions are joined to the referencing tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.operators.joins import broadcast_if_small, semi_join
from quarterlight.sources.workspace import materialize_checkpoint


@dataclass(frozen=True)
class SurrogateKey:
    """A surrogate key column ``name`` derived from the natural key columns ``key``."""

    name: str
    key: Sequence[str]

    def first_choice(self) -> Column:
        """Return the primary hash, which is the id of nearly every key."""
        return F.xxhash64(*self.key)

    def second_choice(self) -> Column:
        """Return the fallback hash, used when the primary hash is already assigned to another key."""
        return F.xxhash64(F.lit(self.name), *self.key)

    def assign(self, members: DataFrame) -> DataFrame:
        """Assign unique ids to rows with distinct natural keys."""
        return self._unless_taken(
            members.withColumn(self.name, self.first_choice()), F.lit(False)
        )

    def extend(self, members: DataFrame, dimension: DataFrame) -> DataFrame:
        """Like ``assign``, for rows to upsert into a dimension: existing keys keep their ids, and no id is reused."""
        members = members.withColumn(self.name, self.first_choice())
        existing = dimension.select(
            *self.key,
            F.col(self.name).alias("_kept"),
            self.first_choice().alias(self.name)
        )
        existing = materialize_checkpoint(
            semi_join(existing, members.select(self.name))
        )
        used_ids = existing.select(
            F.col("_kept").alias(self.name), F.lit(True).alias("_taken")
        )
        joined = members.join(existing.drop(self.name), list(self.key), "left").join(
            used_ids, self.name, "left"
        )
        resolved = self._unless_taken(joined, F.col("_taken"))
        return resolved.withColumn(self.name, F.coalesce("_kept", self.name)).drop(
            "_kept", "_taken"
        )

    def exceptions(self, dimension: DataFrame) -> DataFrame | None:
        """Return the keys whose id differs from their primary hash, or None if there are none (the usual case)."""
        collisions = dimension.filter(F.col(self.name) != self.first_choice())
        collisions = materialize_checkpoint(
            collisions.select(*self.key, F.col(self.name).alias("_moved"))
        )
        return broadcast_if_small(collisions) if collisions.count() else None

    def refer(self, rows: DataFrame, exceptions: DataFrame | None = None) -> DataFrame:
        """Add the surrogate id as a foreign key to rows that contain the natural key."""
        if exceptions is None:
            return rows.withColumn(self.name, self.first_choice())
        joined = rows.join(exceptions, list(self.key), "left")
        return joined.withColumn(
            self.name, F.coalesce("_moved", self.first_choice())
        ).drop("_moved")

    def _unless_taken(self, members: DataFrame, is_id_used: Column) -> DataFrame:
        is_collision = is_id_used | (
            F.row_number().over(Window.partitionBy(self.name).orderBy(*self.key)) > 1
        )
        return members.withColumn(
            self.name,
            F.when(is_collision, self.second_choice()).otherwise(F.col(self.name)),
        )
