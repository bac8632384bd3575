"""Line deduplication, fill-in-the-middle and hash manifests against plain versions on small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import fill_in_middle, line_dedup, merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, dropped int, place string, line int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up():
    """Documents with shared lines, missing values, marks, long texts and one large source."""
    rng, rows = random.Random(3), []
    common = ["Read more", " READ MORE\t", "Äpfel", "äpfel", "", " ", "\x0bEnd\x0c", "rare line", "\x85"]
    for i in range(400):
        lines = [rng.choice(common) if rng.random() < 0.5 else f"line {rng.randrange(60)} of {rng.choice('abc')}"
                 for _ in range(rng.randrange(6))]
        text = rng.choice(["\n", "\n\n", " \n"]).join(lines)
        rows.append([rng.choice([i, i, i * 1000, -i]) if i else 0, text, rng.choice(["en", None]),
                     rng.choice(["a", "a", "a", "ä", "B", None, f"only {i}"]), rng.choice([None, len(text)])])
    rows += [[5000, None, None, None, None], [5001, "", "en", "a", 0], [5002, "has <M> in it " * 9, "en", "a", 1],
             [5003, " ".join(map(str, range(60_000))) + " ", "en", "long", 5], [5004, "ü" * 200_000, "en", "long", 5]]
    return list({r[0]: r for r in rows}.values())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(*r, 7, "x", 3) for r in made_up()]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def results(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def test_lines_that_ten_documents_share_go(spark, folder):
    held = defaultdict(set)
    for i, text, *_ in made_up():
        for line in (text or "").split("\n"):
            held[line_key(line)].add(i)
    gone = {k for k, docs in held.items() if k and len(docs) >= 10}
    want = {}
    for i, text, *_ in made_up():
        lines = (text or "").split("\n")
        kept = [line for line in lines if line_key(line) not in gone]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert results(queries.document_lines(spark, folder)) == want
    assert any(dropped for _, dropped, _ in want.values())


def test_first_place_of_a_line_can_stay(spark):
    rows = [(2, "b\na"), (1, "x\na\nA "), (1, "x\na\nA "), (3, None), (None, "a"), (4, "\n\n")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, dropped long")
    out = line_dedup.without_lines(docs, line_dedup.keep_bitmaps(docs, 2, keep_first=True))
    assert out.columns == ["doc_id", "text", "dropped"]
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, [
        (2, "b", 1), (1, "x", 2), (1, "x", 2), (3, None, 0), (None, "a", 0), (4, "\n\n", 0)]))


def arranged(i, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = [int(sha(f"42:{i}")[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark, folder):
    want = {i: arranged(i, text or "") for i, text, *_ in made_up()}
    got = results(queries.document_middles(spark, folder))
    assert got == {i: (*want[i][:4], sha(want[i][4]), sha(text or "")) for i, text, *_ in made_up()}
    assert {form for _, form, *_ in want.values()} == {"plain", "psm", "spm"}
    whole = fill_in_middle.texts(fill_in_middle.pieces(spark.read.parquet(f"{folder}/documents.parquet")))
    assert results(whole) == {i: (w[1], w[4]) for i, w in want.items()}


def test_middles_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other text"), (None, "no id here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fill_in_middle.digests(fill_in_middle.pieces(docs, moved=100)).collect()
    assert sorted(r.restored_sha256 for r in got) == sorted(sha(t or "") for _, t in rows)


def plain_manifest(rows):
    def leaf(values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def tree(nodes):
        """The root over (hash, names of the leaves below) and every leaf's siblings."""
        proofs = defaultdict(list)
        while len(nodes) > 1:
            above = []
            for k in range(0, len(nodes), 3):
                run = nodes[k:k + 3]
                for node in run:
                    for name in node[1]:
                        proofs[name].append((run.index(node), [o[0] for o in run if o is not node]))
                above.append((sha("".join(o[0] for o in run)), [n for o in run for n in o[1]]))
            nodes = above
        return nodes[0][0], proofs

    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append(row)
    subroots, inner = {}, {}
    for source, members in groups.items():
        members.sort(key=lambda r: r[0])
        subroots[source], proofs = tree([(leaf((r[0], r[3], r[2], r[4], r[1])), [r[0]]) for r in members])
        inner |= {r[0]: proofs[r[0]] for r in members}
    order = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    root, outer = tree([(subroots[s], [s]) for s in order])
    out = {}
    for i, text, lang, source, n_chars in rows:
        steps = inner[i] + outer[source]
        tampered = text
        if zlib.crc32(str(i).encode()) % 2 == 0 and text is not None:
            tampered = text.replace("\n", "")
        node = leaf((i, source, lang, n_chars, tampered))
        for place, others in steps:
            node = sha("".join([*others[:place], node, *others[place:]]))
        proof = sha("".join(h for _, others in steps for h in others))
        out[i] = (leaf((i, source, lang, n_chars, text)), subroots[source], root, proof, node, node == root)
    return out


@pytest.mark.parametrize("block", [3, 27, 3 ** 8])
def test_manifest_proves_rows_and_finds_changes(spark, folder, block):
    want = plain_manifest(made_up())
    assert results(queries.document_manifest(spark, folder, block)) == want
    assert {w[-1] for w in want.values()} == {True, False}


def test_manifest_of_repeated_rows(spark):
    leaves = spark.createDataFrame([(None, None, 1), (None, None, 1), ("a", 2, 1)], "source string, doc_id long, total int")
    leaves = leaves.select(F.col("source").alias("grp"), "doc_id", merkle.row_hash(F.col("doc_id")).alias("node"))
    got = merkle.manifest(leaves, ["doc_id"]).collect()
    twice = sha(sha("-") * 2)
    assert {r.root for r in got} == {sha(twice + sha("1:2"))} and len(got) == 3


def test_empty_tables(spark, empty):
    for query in (queries.document_lines, queries.document_middles, queries.document_manifest):
        assert query(spark, empty).collect() == []
