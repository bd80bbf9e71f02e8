"""Jobs that apply the operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.decontamination import find_contamination
from draftlens.llm.full_sequences import fill_sequences
from draftlens.llm.near_duplicates import join_near_duplicates
from draftlens.llm.packing import pack_documents, write_buckets
from draftlens.llm.passages import remove_repeats
from draftlens.llm.quality_rules import judge_documents
from draftlens.llm.resampling import resample_documents
from draftlens.llm.token_counts import count_tokens
from draftlens.llm.token_files import read_token_files, write_token_files
from draftlens.llm.toxicity import score_toxicity, train_toxicity
from draftlens.llm.warc import read_warc, write_warc
from draftlens.llm.whitening import quantized, whiten_vectors
from draftlens.session import run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document, read back from written token files."""
    folder = run_dir(spark, "token_files")
    write_token_files(_table(spark, sf_dir, "documents"), _vocabulary("byte_bpe_50k.json"), folder, end_id=2, special_tokens=True)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document, with its training sequence and checksum, from the buckets of equal length."""
    pieces = pack_documents(_table(spark, sf_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=1, special_tokens=True)
    return write_buckets(pieces, run_dir(spark, "packing")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_full_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document, with its place in the fewest sequences found."""
    docs = _table(spark, sf_dir, "documents")
    pieces = fill_sequences(docs, _vocabulary("word_bpe_49k.json"), 1, run_dir(spark, "sequences"), special_tokens=True)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place and length of every document found in flat token files by their separators."""
    folder = run_dir(spark, "token_counts")
    index = write_token_files(_table(spark, sf_dir, "documents"), _vocabulary("byte_bpe_50k.json"), folder, end_id=50256, ordered=False)
    return count_tokens(index, 50256, f"{folder}/blocks")


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document are passages of the benchmark, and of which items; and how many items nearly match."""
    docs, benchmark = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    found = find_contamination(docs, benchmark, run_dir(spark, "word_index"), slop=2)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def run_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled as good."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    return resample_documents(docs, labels, run_dir(spark, "importance"))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without a quarter of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether learned rules keep it."""
    judged = judge_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def run_warc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record as read back from the archives written for all pages."""
    archives = write_warc(_table(spark, sf_dir, "pages"), run_dir(spark, "warc"))
    page = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return read_warc(spark, archives).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def run_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the rest."""
    cleaned = remove_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return join_near_duplicates(_table(spark, sf_dir, "documents"), run_dir(spark, "near_duplicates"), width=4, percent=85)


def run_embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's eight strongest components, uncorrelated and of variance one."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", quantized("embedding", 1024, offset=100_000).alias("x"))
    return whiten_vectors(vectors, run_dir(spark, "whitening"))
