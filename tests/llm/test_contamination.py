"""Benchmark search against a direct search for every window."""

import random
import re

from footfall.llm.contamination import find_benchmark_passages, hit_words, is_contaminated


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched_directly(docs, items, window):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            size = min(window, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else ()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out[doc_id] = (len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own))
    return out


def test_equals_direct_search(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(40)] + ["the", "of", "l'été", "x-y"]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    # Made-up items, some short, one without words, one that repeats another.
    items = [(k, " ".join(say(n))) for k, n in enumerate([30, 13, 14, 40, 5, 2, 1, 12])] + [(20, "?!"), (21, None), (22, "")]
    items += [(30, items[0][1].upper())]
    docs = [(100, None), (101, ""), (102, "..."), (103, "the " * 20_000)]
    for doc_id in range(80):
        text = say(rng.randrange(80))
        if rng.random() < 0.6:
            passage = (rng.choice(items[:8])[1]).split()
            at, cut = rng.randrange(len(text) + 1), rng.randrange(5)
            text[at:at] = passage[cut:]
        docs.append((doc_id, rng.choice([" ", ", ", "\n"]).join(text)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (1 << 20, 300):
        found = find_benchmark_passages(df, benchmark, pass_bytes=pass_bytes)
        found = found.select("doc.doc_id", "n_words", hit_words().alias("hit"), "items", is_contaminated().alias("bad"))
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == searched_directly(docs, items, 13)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "kept")], "doc_id long, text string, items string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    row = find_benchmark_passages(docs, nothing).head()
    assert (row.doc["items"], row.n_words, row["items"]) == ("kept", 3, [])
    assert find_benchmark_passages(docs.where("false"), nothing).count() == 0
