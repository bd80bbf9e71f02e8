"""From raw documents to training sequences: filter, remove duplicates, decontaminate and pack.

Every stage takes what the one before it kept, written as Parquet, so a lost
executor never costs more than the stage that runs. The last one writes its
sequences itself, in buckets.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.decontamination import find_contamination
from draftlens.llm.near_duplicates import join_near_duplicates
from draftlens.llm.packing import pack_documents, write_buckets
from draftlens.llm.passages import remove_repeats
from draftlens.llm.quality_rules import apply_rules, learn_rules, text_statistics
from draftlens.session import run_dir

#: Words of the shortest benchmark item that shows a leak.
SHORTEST_LEAK = 5
#: Pieces of text that a worker keeps when it encodes. It still holds memory that earlier stages took.
KEPT_PIECES = 150_000


def _row_key() -> Column:
    """A hash of id and text, never null: rows share it only if they are the same document twice.

    What is judged is the text, so such rows always get the same verdict, and
    the key stays the same if a lost task reads them again.
    """
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with their rows' keys for ids, which may be null or repeated themselves."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are the ids of ``dropped``."""
    rows = docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    return rows.join(dropped.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that learned quality rules reject."""
    rules = learn_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, apply_rules(text_statistics(_keyed(docs)), rules).where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id; a null id comes last."""
    joined = join_near_duplicates(_keyed(docs), run_dir(spark, "near_duplicates"))
    groups = joined.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    keyed = docs.select(_row_key().alias("row_key"), "doc_id", F.struct("*").alias("row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    kept = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first)
    return keyed.join(kept.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that occur elsewhere; other documents keep their text as it is.

    Documents of which nothing is left are dropped. The other columns travel with
    each text, so no row depends on its id.
    """
    row = F.struct(*(name for name in docs.columns if name != "text")).alias("doc_id")
    found = remove_repeats(docs.select(row, "text"), window=50, respace=False)
    cut, length = F.size("removed") > 0, F.length("kept_text")
    columns = {name: F.col("doc_id")[name] for name in docs.columns if name != "text"} | {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(cut, length.cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return found.where(~cut | (length > 0)).select(*(columns[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all words of a shorter one.

    Items of fewer than ``SHORTEST_LEAK`` words don't count: "yes" or "in the same
    year" stand in many texts that never saw the benchmark.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_contamination(_keyed(docs), benchmark, run_dir(spark, "word_index"), shortest=SHORTEST_LEAK)
    return _without(docs, found.where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and cut them into training sequences without padding, in buckets of equal length."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, kept_pieces=KEPT_PIECES)
    return write_buckets(pieces, run_dir(spark, "packing"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the training sequences, read from their buckets."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *first, (_, last) = STAGES
    for number, (_, stage) in enumerate(first):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return last(spark, docs, sf_dir)
