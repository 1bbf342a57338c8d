"""From raw documents to clean, encoded training texts.

Each stage gets what the stage before kept, as a stored table, and returns its
own table. All but the last return the columns of the documents table, whatever
else it has. An empty table stays empty. A null text counts as an empty one; the
quality classifier finds nothing good in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import jobs
from footfall.llm.bpe import encode_texts
from footfall.llm.contamination import find_benchmark_passages, is_contaminated
from footfall.llm.line_duplicates import drop_repeated_lines
from footfall.llm.near_duplicates import group_near_duplicates
from footfall.llm.quality_classifier import score_quality
from footfall.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that look more like bad labelled documents than like good ones.

    Without labelled documents, nothing is known to be bad, and all stay.
    """
    model = jobs.quality_model(spark, folder)
    return score_quality(docs, model).where("score >= 0.5").select("doc.*") if len(model.labels) else docs


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out the lines that nearly repeat an earlier line."""
    return drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones, and one row of those that repeat a doc_id and its text."""
    dropped = group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1 and doc_id is not null").select("doc_id").distinct()
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that give benchmark passages away."""
    return find_benchmark_passages(docs, jobs.read(spark, folder, "benchmark")).where(~is_contaminated()).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every remaining text, and a digest of the text that they decode to."""
    encoded = encode_texts(docs, jobs.default_tokenizer(), decode=True)
    return encoded.select(
        "doc.doc_id", "doc.lang", "doc.source", "n_tokens", "tokens", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in the folder."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
