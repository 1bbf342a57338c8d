"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are sums of signed rows, so that no change needs a recount: a new
document adds its tokens, a deleted one takes them away, and a revised one does
both. Each batch of changes is stored as its own sums under its own name.
Committing a batch again replaces these sums, so a job that failed, or isn't
sure whether it did, can simply run again.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import count_text_tokens

KEYS = ["source", "lang", "tokenizer"]
_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the given version name) and n_tokens of each document."""
    counted = count_text_tokens(docs.select("doc_id", "source", "lang", "text"), tokenizer_file)
    return counted.select("doc.doc_id", "doc.source", "doc.lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def added(counted: DataFrame) -> DataFrame:
    """Changes that add the counted documents."""
    return counted.withColumn("sign", F.lit(1))


def removed(counted: DataFrame) -> DataFrame:
    """Changes that take the counted documents away again."""
    return counted.withColumn("sign", F.lit(-1))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace documents' earlier counts, sources and languages by later ones."""
    return removed(before).unionByName(added(after))


class TokenTotals:
    """The stored totals below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Store the sums of a batch of changes; a batch of the same name is replaced.

        changes has the KEYS, n_tokens and sign (1 or -1). Null keys are values
        of their own; a null n_tokens counts as 0.
        """
        sums = changes.groupBy(*KEYS).agg(
            F.sum(F.col("sign").cast("long")).alias("n_docs"),
            F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("n_tokens"),
        )
        sums.write.mode("overwrite").parquet(f"{self.path}/batch={quote(batch, safe='')}")

    def totals(self) -> DataFrame:
        """Documents and tokens for each key that has any, over all committed batches; no rows before the first one."""
        try:
            stored = self.spark.read.schema(_SCHEMA).parquet(self.path)
        except AnalysisException:
            stored = self.spark.createDataFrame([], _SCHEMA)
        sums = stored.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.where("n_docs <> 0 or n_tokens <> 0")
