"""Groups of equal texts, found by a stream that remembers every text it has seen.

The stream's state, kept on disk by RocksDB and never expired, holds one entry
for each digest of a text: how many rows had it, and the row that stays, with
its doc_id and the place of its content (file and row). New files only add to
the state, so a growing corpus is never read again to find its copies. Equal
rows are counted before they are shuffled, so that thousands of copies of one
text reach the state as a few numbers.

A digest alone doesn't decide. Where it was met more than once, the whole text
is compared with that of the row that stays, and texts that only share a digest
are told apart.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import stored

_STORE = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All stores of an executor share one bounded memory.
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Many small stores would otherwise each reserve megabytes of disk.
    f"{_STORE}.rocksdb.allowFAllocate": "false",
}
# The text that stays is compared with at most about so many copies in one task.
COPIES_PER_TASK = 5_000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _digested(rows: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The normalised text of each row, its digest, and place: what tells rows apart and orders them."""
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.select(place.alias("place"), text.alias("text")).withColumn("digest", digest("text"))


def remember_texts(
    spark: SparkSession, files: str, state: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None
) -> None:
    """Take the Parquet files that are new since the last call into the state below the folder `state`.

    files is a pattern such as "/corpus/documents*.parquet". A run that is
    stopped goes on where it was with the next call. The state is spread over
    spark.sql.shuffle.partitions parts, as set at the first call.
    """
    session = spark.newSession()
    for name, value in {**STATE_CONF, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(name, value)
    reader = session.readStream.schema(spark.read.parquet(files).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    texts = _digested(reader.parquet(files), digest)
    groups = texts.groupBy("digest").agg(F.max("place").alias("last"), F.count(F.lit(1)).alias("n"))
    # The state is the result; nothing else is written.
    stream = groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
    stream.trigger(availableNow=True).start().awaitTermination()


def find_copies(spark: SparkSession, files: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which rows of the remembered files have equal texts, and which of them stays.

    Texts are equal if they are the same after A-Z became a-z; a null text is an
    empty one. Of equal texts, the row with the largest doc_id stays; of several
    such rows, the last one in the files. A null doc_id comes before all others.
    Columns other than doc_id and text are ignored.

    Returns one row for each row of the files: doc_id, keep_id (doc_id of the
    row that stays), group_size, kept and digest. One text must fit into a
    task's memory twice.
    """
    groups = spark.read.format("statestore").load(state).select("key.digest", F.col("value.max").alias("last"), F.col("value.count").alias("n"))
    texts = _digested(spark.read.parquet(files), digest).join(groups, "digest")
    texts = stored(texts.withColumn("text", F.when(F.col("n") > 1, F.col("text"))), "texts")
    repeated = texts.where("n > 1").withColumn("parts", F.ceil(F.col("n") / COPIES_PER_TASK))
    staying = repeated.where("place = last").select(
        "digest", F.col("text").alias("staying"), F.explode(F.sequence(F.lit(1), "parts")).alias("part")
    )
    copies = repeated.withColumn("part", F.pmod(F.xxhash64("place"), "parts") + 1)
    mixed = stored(copies.join(staying, ["digest", "part"]).where("text <> staying").select("digest").distinct(), "mixed-digests")
    if not mixed.isEmpty():
        apart = repeated.join(mixed, "digest", "left_semi").select("digest", "text", "place")
        by_text = apart.groupBy("digest", "text").agg(F.max("place").alias("last"), F.count(F.lit(1)).alias("n"))
        columns = ["digest", "place", "last", "n"]
        texts = texts.join(mixed, "digest", "left_anti").select(columns).union(apart.join(by_text, ["digest", "text"]).select(columns))
    return texts.select(
        "place.doc_id", F.col("last.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("place") == F.col("last")).alias("kept"), "digest"
    )
