"""Removal of lines that nearly repeat an earlier line of any document.

An exact set-similarity join. The distinct words of each line are ordered by
rarity over all documents. Two lines can only be similar if the first few, the
rarest, of their words have one in common, so lines meet on these alone.
Positions, lengths and 128 parities of each set rule out nearly all pairs that
meet by chance, and the full word sets decide.
Lines of equal sets count as one on the way, however often they occur.

Everything is DataFrame expressions; no step runs Python on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

WORD = r"[^\\x20\\x09-\\x0D]+"
# Words are counted in this many groups of equal hash bits: a table of fixed
# size that each task can hold. Grouping changes the order of some words, which
# only has to be the same for all lines.
_GROUP_BITS = 16
_RANK_SHIFT = 56


def _word_hashes(text: str) -> str:
    return f"transform(regexp_extract_all({text}, '{WORD}', 0), word -> xxhash64(word))"


def _group(word: str) -> str:
    return f"cast(shiftrightunsigned({word}, {64 - _GROUP_BITS}) as int)"


def _word_ranks(docs: DataFrame) -> bytes:
    """For each group of words a rank from 0 (rarest) to 127, in steps of the logarithm, as one byte."""
    counts = (
        docs.select(F.explode(F.expr(f"regexp_extract_all(text, '{WORD}', 0)")).alias("word"))
        .groupBy(F.expr(_group("xxhash64(word)")).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    )
    ranks = docs.sparkSession.range(1 << _GROUP_BITS).join(counts, "id", "left").select(
        F.struct("id", F.expr("chr(least(127, cast(4 * ln(1 + coalesce(n, 0)) as long)))").alias("rank")).alias("entry")
    )
    return ranks.agg(F.array_join(F.sort_array(F.collect_list("entry")).getField("rank"), "")).head()[0].encode("ascii")


def _lines(docs: DataFrame):
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _sorted_words(lines: DataFrame, ranks: bytes, min_words: int) -> DataFrame:
    """Replace `line` by `hashes`, its distinct words as numbers, and `words`, numbers that sort by rarity.

    Lines of fewer than min_words distinct words are left out.
    """
    def ranked(word):
        group = F.shiftrightunsigned(word, 64 - _GROUP_BITS).cast("int")
        rank = F.ascii(F.substring(F.lit(ranks), group + 1, 1).cast("string")).cast("long")
        return F.shiftleft(rank, _RANK_SHIFT).bitwiseOR(F.shiftrightunsigned(word, 64 - _RANK_SHIFT))

    # The filter can't move below an explode; below a plain projection it would find all words once more.
    found = F.explode(F.array(F.array_distinct(F.expr(_word_hashes("line")))))
    sets = lines.select("doc_id", "line_no", found.alias("hashes")).where(F.size("hashes") >= min_words)
    return sets.withColumn("words", F.sort_array(F.transform("hashes", ranked)))


def _meetings(earlier: DataFrame, later: DataFrame, percent: int) -> DataFrame:
    """The pairs of lines, as first_a and first_b, that share a rare word and may be similar by all quick tests.

    A later line whose place is negative (-1 less the place) is known to be a repeat and meets no one.
    """
    columns = ("first", "size", "parity0", "parity1", "place")
    earlier, later = (side.select("word", *(F.col(c).alias(f"{c}_{x}") for c in columns)) for side, x in ((earlier, "a"), (later, "b")))
    return (
        earlier.join(later, "word").where("first_a < first_b")
        .where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        # The words from the first common one on must suffice for the common part; known repeats count as having none. A test
        # of place_b alone would be moved below the join, and the entries then be shuffled once for each side.
        .where(f"{100 + percent} * least(size_a - greatest(place_a, -1 - place_a), if(place_b < 0, 0, size_b - place_b)) >= {percent} * (size_a + size_b)")
        # Each word that only one set has changes one parity at most.
        .where(f"{100 + percent} * (bit_count(parity0_a ^ parity0_b) + bit_count(parity1_a ^ parity1_b)) <= {100 - percent} * (size_a + size_b)")
        .select("first_a", "first_b").distinct()
    )


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The later lines, as first, of the pairs whose full word sets are similar."""
    pairs = stored(pairs, "line-pairs")
    wanted = pairs.select(F.explode(F.array("first_a", "first_b")).alias("first")).distinct()
    by_doc = wanted.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_set("first.line_no").alias("wanted"))
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("line_no"), line.alias("line")))
    texts = docs.join(by_doc, "doc_id").select(
        "doc_id", F.inline(F.filter(numbered, lambda x: F.array_contains("wanted", x["line_no"])))
    )
    words = texts.select(
        F.struct("doc_id", "line_no").alias("first"), F.array_distinct(F.expr(_word_hashes("line"))).alias("words")
    ).dropDuplicates(["first"])
    common = F.size(F.array_intersect("words_a", "words_b"))
    similar = (
        pairs.join(words.toDF("first_a", "words_a"), "first_a").join(words.toDF("first_b", "words_b"), "first_b")
        .where(100 * common >= percent * (F.size("words_a") + F.size("words_b") - common))
        .select(F.col("first_b").alias("first")).distinct()
    )
    return stored(similar, "similar-lines")


def find_repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """Find the lines whose word set is similar to that of an earlier line: doc_id and line_no (from 0).

    Lines are the parts between line feeds; a line is earlier if its doc_id is
    smaller or, in one document, its number. Similar means that at least
    `percent` per cent (over 50) of the two lines' distinct words are common to both.
    Lines of fewer than `min_words` distinct words are neither found nor
    compared; with 1, all lines with words take part. Null and empty texts have
    no such lines. Rows without a doc_id are left out; rows that repeat a doc_id
    with its text don't repeat each other's lines.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    ranks = _word_ranks(docs)
    size = F.size("words")
    lines = stored(
        _sorted_words(_lines(docs), ranks, min_words).select(
            "doc_id", "line_no", F.xxhash64("words").alias("set1"), F.hash("words").alias("set2"), size.alias("size"),
            # For each of 128 groups of words by hash, whether the set has an odd number of them, as two numbers of 64 bits.
            *(F.expr(f"aggregate(words, 0L, (bits, word) -> if(word & 64 = {64 * k}, bits ^ shiftleft(1L, cast(word & 63 as int)), bits))")
              .alias(f"parity{k}") for k in (0, 1)),
            # Similar sets very likely share one of these three words.
            F.transform(F.slice(F.sort_array("hashes"), 1, 3), lambda word: F.hash(word)).alias("drawn"),
            # Similar sets share a word among the first size - needed + 1, with needed = percent of size. Numbers
            # of 32 bits suffice to meet on.
            F.transform(
                F.slice("words", 1, size - F.expr(f"cast(ceil({percent} * size(words) / 100) as int)") + 1), lambda word: F.hash(word)
            ).alias("rarest"),
        ),
        "lines",
    )
    sets = lines.groupBy("set1", "set2").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"),
        *(F.first(c).alias(c) for c in ("size", "parity0", "parity1", "drawn", "rarest")),
    )
    sets = stored(sets, "line-sets")
    columns = ["first", "size", "parity0", "parity1"]
    # The most similar other set has one word more. Where even that is too different, as for very short lines, only equal
    # sets are similar, and these are one row already.
    comparable = sets.where(f"100 * size >= {percent} * (size + 1)")
    # Most repeats are similar to the first line that has one of their drawn words. Once these are known, only the other
    # lines must meet all earlier ones; so many lines that are all alike don't meet each other in pairs.
    drawn = comparable.select(*columns, F.lit(0).alias("place"), F.explode("drawn").alias("word"))
    leading = drawn.groupBy("word").agg(F.min(F.struct(*columns, "place")).alias("x")).select("word", "x.*")
    obvious = _confirmed(docs, _meetings(leading, drawn, percent), percent)
    entries = comparable.join(obvious.withColumn("found", F.lit(True)), "first", "left").select(
        *columns, "found", F.posexplode("rarest").alias("place", "word")
    )
    # Known repeats are marked by a negative place, see _meetings.
    entries = entries.select(*columns, "word", F.when(F.col("found"), -1 - F.col("place")).otherwise(F.col("place")).alias("place"))
    similar = obvious.union(_confirmed(docs, _meetings(entries, entries, percent), percent))
    repeats = sets.select("set1", "set2", "first").join(similar.withColumn("similar", F.lit(True)), "first", "left")
    return (
        lines.join(repeats, ["set1", "set2"])
        .where(F.col("similar").isNotNull() | (F.struct("doc_id", "line_no") > F.col("first")))
        .select("doc_id", "line_no").distinct()
    )


def drop_repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """The documents without their repeated lines, see `find_repeated_lines`.

    Columns and their order stay. Texts without repeated lines stay as they
    are; a document that loses all its words this way is left out.
    """
    repeated = find_repeated_lines(docs, percent, min_words).groupBy("doc_id").agg(F.collect_set("line_no").alias("line_nos"))
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(repeated, "doc_id", "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line, at: ~F.array_contains("line_nos", at))
    text = F.when(F.col("line_nos").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return (
        joined.withColumn("doc", F.col("doc").withField("text", text))
        .where(F.col("line_nos").isNull() | F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc.*")
    )
