"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from footfall.llm import near_duplicates
from footfall.llm.near_duplicates import group_near_duplicates


def grouped_directly(docs, size, percent):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return {d: (len(sets[d]), component[d], component[d] == d) for d in sets}


def made_up_documents(seed):
    """Random texts with copies edited step by step, short and odd ones (all made up for the test)."""
    rng = random.Random(seed)
    vocabulary = [f"Wort{i}" for i in range(300)] + ["über", "a"]
    docs = []
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([4, 12, 60, 200]))]
        for _ in range(rng.randrange(1, 9)):
            docs.append((len(docs) * 3 % 997, " ".join(words)))
            for _ in range(rng.randrange(0, max(2, len(words) // 20))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return docs + [(2000, None), (2001, " \n"), (2002, "one"), (2003, "ONE"), (2004, "two words"), (2005, docs[0][1].upper())]


def test_equals_comparison_of_all_pairs(spark):
    for size in (2, 5):
        docs = made_up_documents(size)
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(df, size).collect()}
        assert found == grouped_directly(docs, size, 80)


def test_links_in_the_middle_of_a_large_family(spark):
    """One template with a few differing fields: most pairs are just too different, some are not (made up for the test)."""
    rng = random.Random(5)
    docs = []
    for doc_id in range(1500):
        fields = [f"f{k}v{rng.randrange(60)}" for k in range(14)]
        docs.append((doc_id, " ".join([f"common{k}" for k in range(86)] + fields)))
    sets = [frozenset(text.split()[86:]) for _, text in docs]
    component = list(range(len(docs)))

    def top(x):
        while component[x] != x:
            x = component[x]
        return x

    for b in range(len(docs)):
        for a in range(b):
            common = 86 + len(sets[a] & sets[b])
            if 100 * common >= 80 * (200 - common):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(df, 1).collect()}
    assert found == {doc_id: top(doc_id) for doc_id in range(len(docs))}


def test_texts_that_only_resemble_each_other_are_not_paired(spark, monkeypatch):
    """Every two texts have 71 % in common, except one that nearly equals another (made up for the test)."""
    def words(doc_id, own):
        return [f"common{k}" for k in range(300)] + [f"own{doc_id}x{k}" for k in range(own)]

    docs = [(doc_id, " ".join(words(doc_id, 60))) for doc_id in range(300)]
    docs.append((300, " ".join(words(150, 50))))
    compared, links = [], near_duplicates._links

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return links(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(df, 1).collect()}
    assert found == {doc_id: doc_id for doc_id in range(300)} | {300: 150}
    assert 0 < sum(compared) < len(docs)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "same text here"), (4, "same text here"), (4, "same text here")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in group_near_duplicates(df).collect())
    assert found == [(0, 0, True), (4, 4, True), (4, 4, True)]
    assert group_near_duplicates(df.where("false")).count() == 0
