"""Repeated lines against a comparison of all pairs of lines."""

import random
import re

import corpus_pipeline
from footfall.llm import jobs
from footfall.llm.line_duplicates import drop_repeated_lines, find_repeated_lines


def found_directly(docs, percent, min_words):
    lines = []
    for doc_id, text in docs:
        for line_no, line in enumerate((text or "").split("\n")):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if len(words) >= min_words:
                lines.append(((doc_id, line_no), words))
    lines.sort(key=lambda x: x[0])
    return {
        place for i, (place, words) in enumerate(lines)
        if any(100 * len(words & other) >= percent * len(words | other) for _, other in lines[:i])
    }


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.5)) % 400}" for _ in range(400)]
    lines = [[rng.choice(vocabulary) for _ in range(rng.randrange(1, 25))] for _ in range(150)]
    docs = [(900, None), (901, ""), (902, "\n\n"), (903, " ".join(f"u{i}" for i in range(3000)))]
    for doc_id in range(120):
        own = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(lines))
            for _ in range(rng.randrange(3)):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            own.append(" ".join(line))
        docs.append((doc_id, "\n".join(own)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    for percent, min_words in ((80, 1), (80, 5), (60, 5)):
        found = find_repeated_lines(df, percent, min_words)
        assert {tuple(r) for r in found.collect()} == found_directly(docs, percent, min_words)
        assert "Python" not in found._jdf.queryExecution().toString()


def test_short_lines_take_part(spark, scratch):
    """Lines of one to six words, all made up for the test."""
    rng = random.Random(8)
    docs = [(k, "\n".join(" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(7))) for _ in range(4))) for k in range(60)]
    docs += [(100, "All rights reserved.\n版权所有"), (101, "版权所有\nreserved. All rights\n\nnew"), (102, "a b c d\nv w x y z"), (103, "v w x y")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    df.write.parquet(f"{scratch}/documents.parquet")
    expected = found_directly(docs, 80, 1)
    assert {(101, 0), (101, 1), (103, 0)} <= expected
    found = jobs.repeated_lines(spark, scratch).collect()
    assert {(r.doc_id, line_no) for r in found for line_no in r.removed_lines} == expected
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_lines(spark, df, scratch).collect()}
    assert kept[101] == "\nnew" and 103 not in kept


def test_dropped_lines(spark):
    rows = [(1, "a b c d e\nshort", "x"), (2, "new words come first here\na b c d e\nshort", "y"), (3, "a b c d e", "z"),
            (4, None, "n"), (None, "a b c d e", "o"), (5, "", "p")]
    df = spark.createDataFrame(rows, "doc_id long, text string, line_nos string")
    for min_words, second in ((1, "new words come first here"), (5, "new words come first here\nshort")):
        kept = sorted(map(tuple, drop_repeated_lines(df, min_words=min_words).collect()), key=lambda r: r[2])
        assert kept == [(4, None, "n"), (None, "a b c d e", "o"), (5, "", "p"), (1, "a b c d e\nshort", "x"), (2, second, "y")]
    assert drop_repeated_lines(df.where("false")).count() == 0
