"""The season and league tables, read lazily from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEASON_TABLES = ("teams", "element_types", "elements", "fixtures", "player_history")
LEAGUE_TABLES = (
    "league_entries",
    "draft_choices",
    "gw_squads",
    "manager_history",
    "transactions",
    "raw_payloads",
    "trades",
    "waiver_orders",
    "captain_squads",
    "csv_extracts",
    "season_payloads",
)
TABLES = SEASON_TABLES + LEAGUE_TABLES


class LeagueData:
    """Named access to the input tables of one season and many leagues.

    Tables are read on first use from ``{root}/{name}.parquet``. Frames can
    also be given directly (for instance, small frames built in a test or
    tables read from another store); a given frame wins over the folder.

    Reports derived from several tables (latest squads, ownership rows, the
    manager summary) are memoised on the instance, so a job that builds many
    reports from one ``LeagueData`` plans each of them once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: dict[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "LeagueData":
        return cls(spark, root)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no frame given for table {name!r} and no folder to read it from")
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def derived(self, key: str, build) -> DataFrame:
        """Memoise a frame built from this data under ``key``."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def use(self, key, frame: DataFrame) -> None:
        """Use ``frame`` for ``key`` from now on (for instance a written copy)."""
        self._derived[key] = frame

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, path: str, schema: str, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """A stored table as a stream of its files, whether it is one file or a folder of part files.

    Batches are measured in bytes: each has a fixed cost, which a table of many
    small files would otherwise pay once a file.

    The source takes a single file only as a match of a pattern, so the path's
    last character is written as one that matches itself alone.
    """
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
