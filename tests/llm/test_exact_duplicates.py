"""Equal texts found by the stream, against grouping the texts directly."""

import random

from pyspark.sql import functions as F

from footfall.llm.exact_duplicates import find_copies, remember_texts

SCHEMA = "doc_id long, text string, kept string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grouped_directly(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    order = lambda doc_id: (doc_id is not None, doc_id or 0)
    out = []
    for text, ids in groups.items():
        keep = max(ids, key=order)
        out += [(doc_id, keep, len(ids)) for doc_id in ids]
    return sorted(out, key=repr)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size) for r in df.collect()), key=repr)


def made_up(n, first, seed):
    rng = random.Random(seed)
    texts = ["", None, "A b", "a B", "É", "é", "x" * 50_000, "X" * 50_000] + [f"text {k}" for k in range(12)]
    rows = [(first + k, rng.choice(texts)) for k in range(n)]
    return rows + [rows[0], (None, "A b"), (None, "alone")]


def write(spark, rows, path):
    spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(3).write.parquet(path)


def test_equals_direct_groups_as_files_arrive(spark, scratch):
    files, state = f"{scratch}/documents*.parquet", f"{scratch}/state"
    first, second = made_up(80, 0, 1), made_up(60, 1000, 2)
    write(spark, first, f"{scratch}/documents1.parquet")
    remember_texts(spark, files, state)
    assert found(find_copies(spark, files, state)) == grouped_directly(first)
    write(spark, second, f"{scratch}/documents2.parquet")
    remember_texts(spark, files, state, files_per_batch=1)
    copies = find_copies(spark, files, state)
    assert found(copies) == grouped_directly(first + second)
    # Exactly one row of each group stays, also where a doc_id repeats.
    per_group = copies.groupBy("digest").agg(F.sum(F.col("kept").cast("int")).alias("kept"))
    assert per_group.where("kept <> 1").count() == 0
    # Nothing new: nothing changes.
    remember_texts(spark, files, state)
    assert found(find_copies(spark, files, state)) == grouped_directly(first + second)


def test_texts_that_share_a_digest_are_told_apart(spark, scratch):
    files, state = f"{scratch}/documents*.parquet", f"{scratch}/state"
    rows = made_up(90, 0, 3)
    write(spark, rows, f"{scratch}/documents.parquet")
    weak = lambda text: F.pmod(F.crc32(text), F.lit(5))
    remember_texts(spark, files, state, weak)
    copies = find_copies(spark, files, state, weak)
    assert found(copies) == grouped_directly(rows)
    assert copies.where("kept").count() == len({(text or "").translate(LOWER) for _, text in rows})


def test_empty_table(spark, scratch):
    files, state = f"{scratch}/documents*.parquet", f"{scratch}/state"
    write(spark, [], f"{scratch}/documents.parquet")
    remember_texts(spark, files, state)
    assert find_copies(spark, files, state).count() == 0
