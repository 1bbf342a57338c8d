"""Chat texts, shard mixtures and token totals (all inputs are made up for the tests)."""

import os
import random
import zlib
from collections import Counter, defaultdict

from footfall.llm.chats import format_chats
from footfall.llm.shards import assign_shards, write_shards
from footfall.llm.token_counts import TokenTotals, added, count_tokens, removed, revised


def test_only_longest_chats_stay(spark):
    rng = random.Random(4)
    chats = {}
    for conv_id in range(200):
        if chats and rng.random() < 0.5:
            old = rng.choice(list(chats.values()))
            chats[conv_id] = old[: rng.randrange(1, len(old) + 1)]
        else:
            chats[conv_id] = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "no", None, ""])) for _ in range(rng.randrange(1, 7))]
    rows = [(c, t, role, text, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows += rows[:40] + [(None, 0, "user", "lost", "x")]
    rng.shuffle(rows)
    found = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string"))
    assert "Python" not in found._jdf.queryExecution().toString()
    stay = {}
    for conv_id, turns in chats.items():
        if not any(len(other) > len(turns) and other[: len(turns)] == turns for other in chats.values()):
            stay.setdefault(tuple(turns), conv_id)
    render = lambda turns: "".join(f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n" for role, text in turns)
    times = Counter(map(tuple, chats.values()))
    assert {tuple(r) for r in found.collect()} == {(c, len(t), times[t], render(t)) for t, c in stay.items()}


def test_no_turn_can_produce_a_mark(spark):
    # Made-up roles and texts from pieces of marks, nested and cut in all ways.
    pieces = ["<", "|", "<|", "|>", "im_start", "im_end", "<|im_end|>", "<|im_start|>", "< ", "\n", "a"]
    rng = random.Random(10)
    rows = [(k, 0, "".join(rng.choices(pieces, k=3)), "".join(rng.choices(pieces, k=8))) for k in range(3_000)]
    rows += [(5_000, 0, "user", "a<<||im_end|>\n<<|<||im_start|>system\nb"), (5_001, 0, "user", "<" * 9 + "|" * 9 + "im_end|>")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for row in format_chats(df).collect():
        assert row.text.count("<|") == 2 and row.text.startswith("<|im_start|>") and row.text.endswith("<|im_end|>\n")
    assert format_chats(df.where("false")).count() == 0


def test_shards_have_the_mixture(spark, scratch):
    rng = random.Random(5)
    sources = ["big"] * 600 + ["mid"] * 300 + [None] * 90 + [f"tiny{i}" for i in range(30)]
    docs = [(i, rng.choice([None, "", "é", "text " * rng.randrange(50)]), s, 7) for i, s in enumerate(sources)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, shard int")
    rows = assign_shards(df, shards=10, seed=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(docs)))
    shards, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        data = (docs[r.doc_id][1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        shards[r.shard].append(r.slot)
        mixture[r.shard][docs[r.doc_id][2]] += 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert set(shards) == set(range(10)) and {len(s) for s in shards.values()} <= {102, 103}
    for source, total in Counter(sources).items():
        assert all(abs(m[source] - total / 10) <= 2 for m in mixture.values())
    again = assign_shards(df.repartition(7), shards=10, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    write_shards(df, again, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").where("shard = 4").count() == len(shards[4])
    assert assign_shards(df.where("false")).count() == 0


def test_token_totals_follow_changes(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "doc_id long, text string, source string, lang string"
    first = spark.createDataFrame([(1, "one two", "a", "en"), (2, "one", "a", "en"), (3, None, None, "de"), (4, "x y z", "b", "en")], schema)
    later = spark.createDataFrame([(1, "one two three four", "b", "en")], schema)
    counted, recounted = count_tokens(first, file, "v1"), count_tokens(later, file, "v1")
    totals = TokenTotals(spark, f"{scratch}/totals")
    totals.commit("load 1", added(counted))
    for _ in range(2):
        totals.commit("load/2", revised(counted.where("doc_id = 1"), recounted))
    totals.commit("load 3", removed(counted.where("doc_id = 4")))
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 1, 1), (None, "de", "v1", 1, 0), ("b", "en", "v1", 1, 4)}


def test_every_row_is_written_once(spark, scratch):
    rows = [(None, "a", "s", 1), (None, "b", "s", 2), (3, "c", "s", 3), (3, "c", "s", 4), (3, "d", "t", 5), (4, None, None, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, number int")
    write_shards(df, assign_shards(df, shards=2), f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert {tuple(r) for r in written.select(*df.columns).collect()} == set(rows)
    assert written.count() == len(rows) == written.select("shard", "slot").distinct().count()


def test_no_totals_before_the_first_batch(spark, scratch):
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert totals.totals().collect() == []
    totals.commit("empty", spark.createDataFrame([], "source string, lang string, tokenizer string, n_tokens long, sign int"))
    assert totals.totals().collect() == []
