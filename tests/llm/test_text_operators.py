"""Each text operator against a plain version of what it computes, on small made-up rows."""

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerspark.llm import (byte_bpe, components, fingerprints, near_duplicates, packing, personal_data,
                             pseudo_likelihood, secrets, spans, succession, top_k, toxicity)

SCHEMA = "doc_id long, text string, text_key string, node long, spans int, start string"


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Missing ids and texts, empty, blank and long texts, repeated rows and ids."""
    long = words(random.Random(1), 60_000)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "zwei Wörter 🎈"), (5, long), (5, long), (6, long),
            (7, "same id"), (7, "other text"), (None, "no id"), (None, None)]
    return table(spark, rows), rows


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [(1, "")]).limit(0)


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_secrets_and_links(spark):
    # All credentials here are made up for the test.
    texts = {1: 'é TOKEN = "abcdefgh1234" then secret=short', 2: "AKIA" + "Z" * 12 + " and AKIA123",
             3: "f" * 40 + " " + "a" * 31, 4: "user=alice", 5: "user=alice at https://db.example with password: hunter2",
             6: "secret=token: abcdefghij"}
    rows, found = secrets.find_secrets(table(spark, texts.items()))
    got = {}
    for r in rows.join(found, "text_key").collect():
        got.setdefault(r.doc_id, set()).add((r.kind, texts[r.doc_id][r.start:r.end], r.strong))
    assert got == {1: {("assign", 'TOKEN = "abcdefgh1234', True)}, 2: {("access", "AKIA" + "Z" * 12, True)},
                   3: {("hex", "f" * 40, True)},
                   5: {("user", "user=alice", False), ("short", "password: hunter2", False)}}
    masked = spans.masked(table(spark, texts.items()), found, "#")
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: 'é #" then secret=short', 2: "# and AKIA123", 3: "# " + "a" * 31, 4: "user=alice",
        5: "# at https://db.example with #", 6: texts[6]}


def test_personal_data_keeps_well_formed_spans(spark):
    # Addresses and numbers are made up for the test.
    text = "ü a.b@c.example.org_d@e.fr 1.2.3.4 1.2.3.999 or 4111 1111 1111 1111, 4111 1111 1111 1112 +1 (555) 010-9999 +12"
    rows, found = personal_data.find_personal_data(table(spark, [(1, text), (2, "nothing here")]))
    base = {(r.kind, text[r.start:r.end]) for r in found.where("base").collect()}
    assert base == {("email", "a.b@c.example.org"), ("email", "_d@e.fr"), ("ip", "1.2.3.4"),
                    ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")}
    assert rows.count() == 2


def test_personal_data_learns_other_ways_of_writing(spark):
    # Names, numbers and accounts are made up for the test.
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))

    def account():
        body = digits(18)
        return f"DE{98 - int(body + '131400') % 97:02d}{body}"
    name = lambda: "".join(rng.choices("abcdefghij", k=6))
    plain = lambda: rng.choice([f"order {digits(9)} shipped", f"population {digits(7)} in total", f"{name()} {name()}",
                                f"part AB{digits(18)} in stock"])
    known = [rng.choice([lambda: f"write to {name()}@{name()}.org", lambda: f"it is +1 ({digits(3)}) {digits(3)}-{digits(4)}",
                         lambda: f"pay to {account()}", lambda: f"{name()} @ {name()} festival", plain])() for _ in range(1500)]
    hidden = {i: (f"{plain()}, {said} ", span, f" and {plain()}") for i, (said, span) in enumerate(
        [f for _ in range(30) for f in (("write to", f"{name()} (at) {name()} (dot) org"), ("pay to", account()),
                                        ("it is", f"({digits(3)}) {digits(3)}-{digits(4)}"))], 10_000)}
    ordinary = {i: plain() for i in range(20_000, 20_100)}
    texts = {**dict(enumerate(known)), **{i: "".join(t) for i, t in hidden.items()}, **ordinary}
    rows, found = personal_data.find_personal_data(table(spark, texts.items()))
    got = {}
    for r in rows.join(found.where("not base"), "text_key").collect():
        got.setdefault(r.doc_id, set()).add(texts[r.doc_id][r.start:r.end].strip())
    caught = [span in got.get(i, ()) for i, (_, span, _) in hidden.items()]
    assert sum(caught[0::3]) >= 27 and sum(caught[1::3]) >= 27 and sum(caught[2::3]) >= 27, [sum(caught[k::3]) for k in range(3)]
    assert sum(i in got for i in ordinary) <= 3


def test_byte_bpe_equals_tiktoken_and_decodes(odd):
    path = vocabulary_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(odd[0], path), path).collect()
    assert (sorted((str(r.doc_id), r.ids, bytes(r.decoded).decode()) for r in got)
            == sorted((str(i), plain.encode_ordinary(t or ""), t or "") for i, t in odd[1]))
    balloon = next(r for r in got if r.doc_id == 4)
    assert balloon.starts[0] == 0 and balloon.starts[-1] == len("zwei Wörter ") and balloon.starts == sorted(balloon.starts)
    # A run of ids may begin inside a character.
    assert byte_bpe.ByteBpe(open(path, "rb").read()).decode(np.array(balloon.ids[-1:])) in [b"\x88", "🎈".encode()]


def test_packing_is_tight_and_complete(spark, odd):
    pieces = packing.token_pieces(odd[0], vocabulary_file("byte_bpe_50k.json"), capacity=512)
    placed = packing.pack(pieces, capacity=512).toPandas()
    assert len(placed) == pieces.count() and set(placed.groupby("sequence_id").length.sum() <= 512) == {True}
    ordered = placed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert (placed[placed.piece > 0].length == 512).all()
    sizes = np.random.default_rng(1).integers(1, 513, 5000)
    assert packing.best_fit(sizes, 512)[0].max() + 1 <= -(-sizes.sum() // 512) * 1.01


def test_pipeline_result_holds_the_training_sequences(spark, odd):
    import corpus_pipeline

    placed = corpus_pipeline.pack_sequences(spark, odd[0], "")
    got = [np.frombuffer(r.ids, "<u4") for r in packing.sequences(placed).collect()]
    encoder = packing._encoder(open(vocabulary_file("byte_bpe_50k.json"), "rb").read())
    want = Counter(i for _, t in odd[1] for i in [*encoder.encode_ordinary(t or ""), 0])
    assert Counter(np.concatenate(got).tolist()) == want and max(map(len, got)) <= 2048


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-5, 6, (700, 8))
    vectors[300:500] = vectors[300]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (None, [1] * 8), (900, None),
                                                               (901, [None] * 8), (902, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k.nearest(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    want = set()
    for q in range(0, 700, 50):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_without_clusters_compares_many_vectors_at_once(monkeypatch):
    vectors = np.floor(np.random.default_rng(4).normal(0, 32, (20_000, 64))).astype(np.int64)
    ids, steps, compare = np.arange(len(vectors)), [], top_k.Search.compare
    monkeypatch.setattr(top_k.Search, "compare", lambda *args: (steps.append(1), compare(*args)))
    found = top_k.Search(vectors[::100], ids[::100], vectors, ids, 5)
    for q, best in zip(ids[::100], found.found):
        score = vectors @ vectors[q]
        assert best.tolist() == [i for i in np.lexsort((ids, -score)) if i != q][:5]
    assert len(steps) < 1000


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(4)
    bad = ["grumblesnork", "vilefrotz", "snarkwort"]  # stand-ins for insults

    def text(toxic):
        out = words(rng, 80).split()
        for _ in range(3 * toxic):
            out.insert(rng.randrange(80), rng.choice(bad))
        return " ".join(out)

    rows = [(i, text(i % 2), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 160").select("doc_id", "toxic"), sample=70)
    scored = toxicity.score(docs.where("doc_id >= 160"), model).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in scored) >= 0.95 * len(scored)


def test_toxicity_without_enough_labels(spark, odd):
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0), (5, None), (6, 7), (99, 1)], "doc_id long, toxic int")
    model = toxicity.fit(odd[0], labels)
    assert {round(r.toxicity, 3) for r in toxicity.score(odd[0], model).collect()} == {0}


def test_toxicity_with_one_text_of_each_label(spark):
    docs = spark.createDataFrame([(i, ["plain words", "vilefrotz here"][i % 2]) for i in range(8)], "doc_id long, text string")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(docs, model).collect())


def test_toxicity_learns_from_whole_texts():
    texts = [" ".join([words(random.Random(i), 800), *["plainlate"] * 400]) for i in range(20)]
    model = toxicity.Model.trained(pd.Series([*texts, *["snarkwort"] * 20]), np.repeat([0, 1], 20))
    assert b"plainlate" in model.ordinary


def test_pipeline_drops_what_counts_as_toxic(spark, tmp_path, monkeypatch):
    import corpus_pipeline

    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(toxicity, "scored", lambda docs, model: F.col("doc_id") / 10)
    docs = table(spark, [(i, "some text") for i in range(10)]).withColumn("toxicity", F.lit("theirs"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.toxicity) for r in kept.collect()) == [(i, "theirs") for i in range(3)]


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(5), []
    for family in range(12):
        base = words(rng, rng.choice([3, 12, 60, 120])).split()
        for copy in range(rng.choice([1, 2, 9])):
            own = list(base)
            for _ in range(rng.randrange(0, 4)):
                own[rng.randrange(len(own))] = "edit%d" % rng.randrange(99)
            rows.append((len(rows), " ".join(own).title() if copy % 2 else " ".join(own)))
    rows += [(100, None), (101, ""), (102, "\t")]

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    assert [got[i].n_shingles for i, _ in rows] == list(map(len, sets))
    alike = {(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and label[i] == label[j]}
    assert alike == {(i, j) for i in range(len(rows)) for j in range(i)
                     if got[rows[i][0]].group_id is not None and got[rows[i][0]].group_id == got[rows[j][0]].group_id}
    kept = near_duplicates.without_near_duplicates(table(spark, rows + rows)).collect()
    assert Counter(r.doc_id for r in kept) == Counter(
        {rows[i][0]: 1 for i in range(len(sets)) if sets[i] and i == min(j for j, x in enumerate(label) if x == label[i])}
        | {100: 2, 101: 2, 102: 2})


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    links = chain.union(spark.createDataFrame([(500, 600), (600, 500), (700, 700)], "a long, b long"))
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {**{i: 0 for i in range(200)}, 500: 500, 600: 500, 700: 700}


def test_fingerprints_within_radius_equal_brute_force(spark):
    rng = random.Random(6)
    prints = [rng.getrandbits(63) for _ in range(60)]
    prints += [p ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(6))) for p in prints] + prints[:5]
    got = {r.fingerprint: r.near for r in fingerprints.near_counts(
        spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()}
    assert got == {p: sum((p ^ q).bit_count() <= 3 for q in prints) - 1 for p in set(prints)}


def test_succession_follows_ids(spark, monkeypatch):
    monkeypatch.setattr(succession, "RANGE", 10)
    ids = random.Random(7).sample([*range(80), *range(10**9, 10**9 + 80)], 160)
    ranged = succession.ranged(spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string"))
    pairs = ranged.withColumn("next", F.lead("text").over(succession.in_order())).where("not guest").collect()
    order = sorted(ids)
    assert {r.doc_id: r.next for r in pairs} == {i: f"t{j}" for i, j in zip(order, order[1:] + order[:1])}


def test_pseudo_likelihood_prefers_text_in_context(spark):
    rng = random.Random(8)
    sides = [[f"{s}{i}" for i in range(40)] for s in "xy"]  # two languages that never mix
    rows = [(i, " ".join(rng.choices(sides[i % 2], k=120))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    known = pseudo_likelihood.vocabulary(docs)
    network = pseudo_likelihood.train(docs, known)
    mixed = " ".join(rng.choices(sides[0] + sides[1], k=400))
    got = {r.doc_id: r.per_word for r in pseudo_likelihood.score(
        spark.createDataFrame([(1, rows[0][1]), (2, mixed), (3, None)], "doc_id long, text string"), known, network).collect()}
    assert got[1] > got[2] + 0.2, got
    assert got[3] is None


def test_pseudo_likelihood_tells_rare_words_apart(spark):
    common = " ".join(f"w{i}" for i in range(5000))
    rows = [(i, common) for i in range(30)] + [(100 + i, "seldom") for i in range(20)] + [(200, "xqzzkv")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = pseudo_likelihood.vocabulary(docs)
    got = {r.doc_id: r.per_word for r in pseudo_likelihood.score(docs, known, pseudo_likelihood.train(docs, known)).collect()}
    assert got[100] > got[200] + 1, (got[100], got[200])


def test_a_large_family_of_near_copies_loses_no_link(spark):
    """Texts that all share their tree keys, each with changed words of its own."""
    rng, n = random.Random(5), 5000
    base = words(rng, 80).split()
    texts = []
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randint(1, 5)):
            text[rng.randrange(80)] = words(rng, 1)
        texts.append(text)
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(
        table(spark, enumerate(map(" ".join, texts))).repartition(4)).collect()}
    # Changed words are random, so two texts share only shingles of the common base.
    kept = np.array([[t[i:i + 5] == base[i:i + 5] for i in range(76)] for t in texts], np.float32)
    shared = kept @ kept.T
    linked = np.argwhere(np.triu(100 * shared >= 75 * (2 * 76 - shared), 1))
    assert len(linked) > n and all(got[a] == got[b] for a, b in linked)
    assert {g for g, size in Counter(got.values()).items() if size > 1} == {got[a] for a, _ in linked}
