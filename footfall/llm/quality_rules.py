"""Quality rules whose cutoffs rarely reject a good text.

A rule rejects texts in which some share, such as that of symbols, exceeds a
cutoff. Cutoffs aren't guessed: labelled documents that take no other part say
how many good texts each would reject. A cutoff is allowed in a language only if
an exact binomial test shows that its rate of false rejections there is below
its rule's equal part of the limit, so that all rules together stay below the
limit. The tests of all rules, cutoffs and languages share one error
probability (Bonferroni), so that with the stated confidence no chosen cutoff
breaks the limit anywhere.

Everything is DataFrame expressions; no step runs Python on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

WORD = r"[^\\x20\\x09-\\x0D]+"
REPEAT_WORDS = 8  # a power of two
# The share that each rule looks at.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
CUTOFFS = [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5]
FALSE_REJECTIONS = 0.01
ERROR = 0.05
# Losing a share of the good texts is as bad as keeping ten times this share of the bad ones.
GOOD_WEIGHT = 10


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add to each row of docs the counts that the rules use; a null text counts as an empty one.

    n_words and word_chars: words between white space, and their characters.
    n_symbols: characters of #*$%&|<>. n_capitals: letters A-Z. n_lines: lines
    with a word; n_dup_lines: those equal to an earlier one. n_repeat_words:
    words in runs of REPEAT_WORDS words that the text has at least twice.
    The columns come in a struct `measures`, so that they hide no others.
    """
    k = REPEAT_WORDS
    body = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(
        F.struct("*").alias("doc"),
        F.expr(f"regexp_extract_all(coalesce(text, ''), '{WORD}', 0)").alias("words"),
        F.expr(r"filter(split(coalesce(text, ''), '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
    )
    # Hashes of the 1, 2, 4 ... k words from each word on: each step joins two neighbours.
    runs = parts.withColumn("runs", F.transform("words", lambda word: F.xxhash64(word)))
    for step in (1 << i for i in range(k.bit_length() - 1)):
        runs = runs.withColumn("runs", F.expr(
            f"zip_with(slice(runs, 1, greatest(size(runs) - {step}, 0)), slice(runs, {step + 1}, size(runs)), (a, b) -> xxhash64(a, b))"
        ))
    # Only texts in which some run repeats need to know where.
    ranked = runs.withColumn(
        "ranked", F.expr("if(size(array_distinct(runs)) < size(runs), sort_array(transform(runs, (run, at) -> struct(run, at))), null)")
    )
    repeats = ranked.withColumn(
        "repeats",
        F.expr("sort_array(transform(filter(transform(ranked, (x, i) -> struct(x.at as at, "
               "coalesce(x.run = get(ranked, i - 1).run, false) or coalesce(x.run = get(ranked, i + 1).run, false) as again)), "
               "x -> x.again), x -> x.at))"),
    )
    covered = F.expr(
        f"coalesce(aggregate(transform(repeats, (at, i) -> least({k}, coalesce(get(repeats, i + 1) - at, {k}))), 0L, (total, n) -> total + n), 0L)"
    )
    return repeats.select(
        "doc",
        F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols", "n_capitals",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            covered.alias("n_repeat_words"),
        ).alias("measures"),
    )


def _log_factorial(n: str) -> str:
    """ln(n!), from Stirling's series at n + 8."""
    x = f"({n} + 8.0D)"
    steps = " + ".join(f"ln({n} + {i}.0D)" for i in range(1, 9))
    return f"({x} * ln({x}) - {x} + ln({x} * 2 * pi()) / 2 + 1 / (12 * {x}) - 1 / (360 * pow({x}, 3)) - ({steps}))"


def binomial_tail(k: str, n: str, p: float) -> Column:
    """The probability of at most k successes in n trials of probability p, for columns k and n with k <= n.

    The terms are added from the kth downwards. Where they matter k lies below
    n * p, and terms further down than the stated count are too small to count.
    """
    top = f"exp({_log_factorial(n)} - {_log_factorial(k)} - {_log_factorial(f'({n} - {k})')} + {k} * ln({p}D) + ({n} - {k}) * ln(1 - {p}D))"
    terms = f"cast(least({k}, 100 + 20 * sqrt({n} * {p}D)) as int)"
    total = (
        f"aggregate(sequence(0, {terms}), named_struct('term', 1.0D, 'total', 0.0D), (sum, i) -> named_struct("
        f"'term', sum.term * ({k} - i) / ({n} - {k} + i + 1) * {(1 - p) / p}D, 'total', sum.total + sum.term), sum -> sum.total)"
    )
    # Above the mean the answer is at least about a half, and the terms there would first grow.
    return F.expr(f"if({k} >= {n} * {p}D, 1.0D, least(1.0D, {top} * {total}))")


def choose_cutoffs(measured: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """For each stratum and rule, the best cutoff that is shown to be safe: stratum, rule, cutoff.

    measured has stratum, label (1 good, 0 bad) and a column for each rule. Of
    the safe cutoffs, the one with the largest share of bad texts rejected less
    GOOD_WEIGHT times the share of good ones is taken, and the laxest of equals. Where the labelled
    good texts are too few to show anything, there is no row and so no rule.
    false_rejections limits the share of good texts that all rules together reject.
    """
    shares = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("share")) for rule in RULES)))
    rejected = F.col("share") > F.col("cutoff")
    counts = (
        measured.where("label in (0, 1)").select("stratum", "label", shares.alias("x")).select("stratum", "label", "x.*")
        .withColumn("cutoff", F.explode(F.array(*map(F.lit, CUTOFFS))))
        .groupBy("stratum", "rule", "cutoff").agg(
            F.count_if(F.col("label") == 1).alias("good"), F.count_if((F.col("label") == 1) & rejected).alias("good_rejected"),
            F.count_if(F.col("label") == 0).alias("bad"), F.count_if((F.col("label") == 0) & rejected).alias("bad_rejected"),
        )
    )
    tests = counts.agg(F.count(F.lit(1))).scalar()
    gain = F.col("bad_rejected") / F.greatest("bad", F.lit(1)) - GOOD_WEIGHT * F.col("good_rejected") / F.greatest("good", F.lit(1))
    return (
        counts.where(binomial_tail("good_rejected", "good", false_rejections / len(RULES)) <= F.lit(error) / tests)
        .withColumn("gain", gain).where("gain > 0")
        .groupBy("stratum", "rule").agg(F.max(F.struct("gain", "cutoff")).getField("cutoff").alias("cutoff"))
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """Judge every text by rules with cutoffs chosen for its language from labelled documents.

    docs has doc_id, text and lang; labels has doc_id and quality (1 good, 0
    bad). Returns doc_id, the measures of `measure_texts`, base_failed (fewer
    than 20 words, or over 30 % of them repeated), rejected_by (the rules that
    reject the text) and kept. Null languages are one stratum. Null and empty
    texts fail. Labels without a document, and null labels, count for nothing.
    """
    share = {rule: F.expr(f"coalesce(try_divide({sides[0]}, {sides[1]}), 0)") for rule, sides in ((r, s.split(" / ")) for r, s in RULES.items())}
    measured = stored(
        measure_texts(docs.select("doc_id", "text", "lang")).select(
            "doc.doc_id", F.coalesce(F.concat(F.lit("="), "doc.lang"), F.lit("")).alias("stratum"), "measures.*"
        ).withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")),
        "measures",
    ).withColumns(share)
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    # What the base rule rejects anyway tells nothing about the others.
    cutoffs = choose_cutoffs(measured.where("not base_failed").join(marked, "doc_id"), false_rejections, error)
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    over = [F.when(F.col(rule) > F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule in RULES]
    judged = measured.join(by_stratum, "stratum", "left").withColumn("rejected_by", F.array_compact(F.array(*over)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "base_failed", "rejected_by",
        (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"),
    )
