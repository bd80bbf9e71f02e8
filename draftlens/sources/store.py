"""A keyed table in the shared folder that jobs update incrementally and that
survives being stopped and rerun.

Updates are deltas: each one writes only the rows it changes into a folder
of its own, ``versions/v=<n>/a=<attempt>``, and only then appends rows to
the ``log`` table naming the version, the attempt and the input batches it
applied. A reader takes every logged attempt since the newest base and
keeps, per key, the newest row (by the table's order column, then the
version). Without keys, every logged row counts. An attempt written by a run that stopped before logging it is
never read, and the rerun writes the same version as a new attempt; nothing
is ever overwritten or removed, and an update costs as much as its changes,
not as much as the table. ``compact`` writes the current rows as a new base
so reads stay short. Batches already in the log are skipped, so applying
input twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.series import latest_per_key

_LOG_SCHEMA = "version bigint, attempt string, batch bigint, base boolean"


class VersionedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str],
        order: str | None = None, slices: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = order
        self.slices = slices
        self.columns = spark.createDataFrame([], schema).columns

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def latest_version(self, before: int | None = None) -> int | None:
        log = self.log()
        if before is not None:
            log = log.where(F.col("version") < F.lit(before))
        return log.agg(F.max("version")).first()[0]

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """The table as of the newest logged version (below ``before`` if given).

        ``where`` keeps only some keys. A condition on the ``slices`` column leaves
        the files of other slices unread.
        """
        log = self.log()
        if before is not None:
            log = log.where(F.col("version") < F.lit(before))
        newest, base = log.agg(
            F.max("version"), F.max(F.when(F.col("base"), F.col("version")))
        ).first()
        if newest is None:
            return self.spark.createDataFrame([], self.schema)
        committed = log.where(F.col("version") >= F.lit(base if base is not None else 0)).select(
            F.col("version").alias("v"), F.col("attempt").alias("a")
        ).distinct()
        rows = (
            self.spark.read.schema(f"{self.schema}, v bigint, a string")
            .option("basePath", f"{self.path}/versions")
            .parquet(f"{self.path}/versions")
            .where(F.lit(True) if where is None else where)
            .join(F.broadcast(committed), ["v", "a"], "left_semi")
        )
        if not self.keys:
            return rows.select(*self.columns)
        rank = F.struct(*([F.col(self.order)] if self.order else []), F.col("v"))
        carry = [c for c in self.columns if c not in self.keys]
        newest_rows = latest_per_key(rows.withColumn("_newest", rank), self.keys, "_newest", carry)
        return newest_rows.select(*self.columns)

    def applied_batches(self) -> DataFrame:
        return self.log().select("batch").where(F.col("batch").isNotNull()).distinct()

    def commit(
        self, rows: DataFrame, version: int, batches: DataFrame | None = None, base: bool = False
    ) -> None:
        """Write ``rows`` (the changed rows) as ``version``, then log it."""
        attempt = uuid.uuid4().hex
        written = rows.select(*self.columns).write.mode("errorifexists")
        (written.partitionBy(self.slices) if self.slices else written).parquet(
            f"{self.path}/versions/v={version}/a={attempt}"
        )
        if batches is None:
            entry = self.spark.range(1).select(F.lit(None).cast("long").alias("batch"))
        else:
            entry = batches.select(F.col("batch").cast("long"))
        entry.select(
            F.lit(version).cast("long").alias("version"), F.lit(attempt).alias("attempt"),
            "batch", F.lit(base).alias("base"),
        ).write.mode("append").parquet(self.log_path)

    def compact(self) -> None:
        """Write the current rows as a new base version; later reads start there."""
        self.commit(self.read(), self.next_version(), base=True)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1
