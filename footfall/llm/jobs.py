"""The jobs on a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import quality_classifier
from footfall.llm.bpe import encode_texts
from footfall.llm.chats import format_chats
from footfall.llm.contamination import find_benchmark_passages, hit_words, is_contaminated
from footfall.llm.exact_duplicates import find_copies, remember_texts
from footfall.llm.fill_in_middle import fill_in_middle, restored_text
from footfall.llm.lexical_search import search
from footfall.llm.line_duplicates import find_repeated_lines
from footfall.llm.near_duplicates import group_near_duplicates
from footfall.llm.passages import remove_repeated_passages
from footfall.llm.quality_rules import apply_quality_rules
from footfall.llm.shards import assign_shards
from footfall.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules look at."""
    return apply_quality_rules(read(spark, folder, "documents"), read(spark, folder, "labels"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in one of 40 shards with the sources' mixture and equal row counts."""
    placed = assign_shards(read(spark, folder, "documents"), shards=40)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    encoded = encode_texts(read(spark, folder, "documents").select("doc_id", "text"), tokenizer or default_tokenizer(), decode=True)
    return encoded.select(
        "doc.doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of earlier ones, and a digest of the others."""
    cut = remove_repeated_passages(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' words inside benchmark passages, and which items they show."""
    found = find_benchmark_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose pairs of adjacent words are nearly the same."""
    return group_near_duplicates(read(spark, folder, "documents"), shingle_words=2)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the numbers of the lines that nearly repeat an earlier line."""
    docs = read(spark, folder, "documents")
    lines = find_repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed_lines"))
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return docs.select("doc_id").join(lines, "doc_id", "left").select(
        "doc_id", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines")
    )


def held_out() -> Column:
    """A third of the documents, whose labels the classifier never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, folder: str) -> quality_classifier.Model:
    """The classifier, learnt from labelled documents that aren't held out."""
    labels = read(spark, folder, "labels").where(~held_out())
    return quality_classifier.fit(quality_classifier.sample_labelled(read(spark, folder, "documents"), labels, "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to documents that are labelled good."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(docs, quality_model(spark, folder)).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations as training texts, without snapshots of longer ones."""
    return format_chats(read(spark, folder, "conversations"))


def equal_texts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays.

    state is the folder of what earlier runs have seen; without one, all
    documents are taken in anew.
    """
    files, state = f"{folder}/documents*.parquet", state or new_work_dir(spark, "seen-texts")
    remember_texts(spark, files, state)
    found = find_copies(spark, files, state)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), top=20)


def middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for training on missing middle parts, with digests of the result and of the text it gives back."""
    found = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
