"""Text measures, the binomial test and the chosen cutoffs."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from footfall.llm.quality_rules import apply_quality_rules, binomial_tail, measure_texts


def measured_directly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), len("".join(words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a b c d e f g h", "x " * 500, "Ünï \x0b cödé | < 𝒳 #\n\nÜnï\n\n\r\nÜnï", "tick tock " * 9 + "end"]
    for _ in range(60):
        words = [rng.choice("abc") for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", " ", "\n"]) for w in words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("measures", F.lit("clash"))
    for row in measure_texts(df).collect():
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == measured_directly(row.doc.text)


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 5, 40, 700, 5000) for k in {0, 1, n // 200, n // 60} if k <= n]
    found = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail("k", "n", 0.02).alias("p")).collect()
    for k, n, p in found:
        exact = math.fsum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert math.isclose(p, exact, rel_tol=1e-6) if k < n * 0.02 else p == 1


def test_rules_keep_good_texts(spark):
    """Made-up texts: symbol noise is labelled bad; French has too few labels for any rule."""
    rng = random.Random(2)
    say = lambda mark: " ".join(f"w{rng.randrange(10**6)}{mark}" for _ in range(40))
    docs = [(i, say("###" if i % 5 == 0 else ""), "en") for i in range(6000)]
    docs += [(10_000, say("###"), "fr"), (10_001, say("###"), None), (10_002, None, "en"), (10_003, "short", "en")]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(5800)] + [(10_000, 0), (77_777, 1), (5900, None)], "doc_id long, quality int")
    result = apply_quality_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string"), labels)
    kept = {r.doc_id: r.kept for r in result.collect()}
    assert kept == {i: i % 5 != 0 for i in range(6000)} | {10_000: True, 10_001: True, 10_002: False, 10_003: False}
    assert "Python" not in result._jdf.queryExecution().toString()
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string"), labels).count() == 0
