"""Load landed JSON files from a folder, each file once.

A crawl saves every document as a file whose path is the request, and loads run
from time to time. The stored table tells which files earlier runs have read, so a
run lists the folder but opens only the files added since. Tasks list the folders and
read the files: their names never pass through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.series import tasks_for
from draftlens.sources.store import VersionedTable

LANDED_SCHEMA = (
    "file_name string, run int, endpoint string, id bigint, event int, fetched_at timestamp, body string"
)
#: Listing a folder or opening a file is one request to the store.
_REQUESTS_PER_TASK = 5_000
_BATCH_BYTES = 32 << 20
_LISTED = "name string, is_file boolean"


def landed_store(spark: SparkSession, path: str) -> VersionedTable:
    """The stored payload table. Its rows are only ever added to."""
    return VersionedTable(spark, path, LANDED_SCHEMA, keys=[])


def request_columns(file_name: Column) -> dict[str, Column]:
    """Endpoint, ids and fetch time from a file's path such as ``entry/7/event/3/1792667971.json``.

    The endpoint is the request without its numbers (``entry/event``). ``event``
    is the number after the part of that name, ``id`` the other one: a player, a
    league or an entry. Either is null in a request without it. So is
    ``fetched_at`` if the name isn't a number of seconds since 1970.
    """
    request = F.regexp_extract(file_name, "^(.*)/[^/]*$", 1)
    number = lambda text, pattern: F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
    without_event = F.regexp_replace(request, "(^|/)event/[0-9]+(?=/|$)", "$1event")
    seconds = number(file_name, "(?:^|/)([0-9]+)[.]json$").try_cast("long")
    return {
        "endpoint": F.array_join(F.filter(F.split(request, "/"), lambda part: ~part.rlike("^[0-9]+$")), "/"),
        "id": number(without_event, "(?:^|/)([0-9]+)(?=/|$)").try_cast("long"),
        "event": number(request, "(?:^|/)event/([0-9]+)(?=/|$)").try_cast("int"),
        "fetched_at": F.timestamp_seconds(seconds),
    }


def load_landed_files(spark: SparkSession, landing: str, store_path: str, run: int, files_per_batch: int = 50_000) -> DataFrame:
    """Add the files below ``landing`` that no earlier run has loaded, and return the stored table.

    ``run`` names this run in its rows. Every file gives one row, whatever its
    content: bodies are kept unchanged, to be judged later, and an empty file has
    an empty one. Files must not change once they have landed; one that does is
    not read again. Files and folders whose names begin with a dot or an underscore
    are unfinished or hidden, and are left out. Files are stored in batches of about
    ``files_per_batch``. After a stop, the next run loads those that the stopped run
    hadn't stored; rows stored by that run keep its name. ``store_path`` also takes
    the lists of files.
    """
    store = landed_store(spark, f"{store_path}/table")
    lists = f"{store_path}/lists/{uuid.uuid4().hex}"
    listed = _list_files(spark, landing, lists)
    listed.join(store.read(), "file_name", "left_anti").write.parquet(f"{lists}/new")
    new = spark.read.schema("file_name string").parquet(f"{lists}/new")
    batches = -(-new.count() // files_per_batch)
    for batch in range(batches):
        files = new.where(F.pmod(F.xxhash64("file_name"), F.lit(batches)) == batch)
        read = files.repartition(tasks_for(files, _REQUESTS_PER_TASK)).mapInArrow(_read_files(landing), "file_name string, content binary")
        named = read.select("file_name", F.col("content").cast("string").alias("body"), F.lit(run).alias("run"))
        store.commit(named.withColumns(request_columns(F.col("file_name"))), store.next_version())
    return store.read()


def _list_files(spark: SparkSession, landing: str, lists: str) -> DataFrame:
    """The names of all files below ``landing``, listed one level of folders after the other."""
    folders, level = spark.createDataFrame([("",)], "name string"), 0
    while not folders.isEmpty():
        spread = folders.repartition(tasks_for(folders, _REQUESTS_PER_TASK))
        spread.mapInArrow(_list_folders(landing), _LISTED).write.parquet(f"{lists}/levels/level={level}")
        folders = spark.read.schema(_LISTED).parquet(f"{lists}/levels/level={level}").where("not is_file").select("name")
        level += 1
    return spark.read.schema(_LISTED).parquet(f"{lists}/levels").where("is_file").select(F.col("name").alias("file_name"))


def _list_folders(landing: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(landing)
        root = root.rstrip("/")
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = [x for x in store.get_file_info(fs.FileSelector(f"{root}/{name}")) if not x.base_name.startswith((".", "_"))]
                names = [f"{name}/{x.base_name}".lstrip("/") for x in found]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([x.is_file for x in found], pa.bool_())], ["name", "is_file"])

    return listed


def _read_files(landing: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(landing)
        names, contents, held = [], [], 0
        packed = lambda: pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(contents, pa.binary())], ["file_name", "content"])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root.rstrip('/')}/{name}", compression=None) as file:
                    contents.append(file.read())
                names.append(name)
                held += len(contents[-1])
                if held >= _BATCH_BYTES:
                    yield packed()
                    names, contents, held = [], [], 0
        yield packed()

    return read
