"""Token files, Merkle manifests and hard negatives against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtables.llm import hard_negatives, merkle, token_files
from logtables.llm.tokens import default_tokenizer

# Columns beyond the expected ones have names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, place long, digest string"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


@pytest.fixture(scope="module")
def documents(spark):
    """Trees of one, two, three and many leaves, null fields, an empty and a very long text, repeated rows and ids."""
    draw = random.Random(5)
    rows = [(k, f"text {k} " * draw.randint(0, 9), draw.choice("xyyzzzz"), "s", k % 5, 1, "d") for k in range(60, 0, -1)]
    rows += [(101, None, None, None, None, None, None), (102, "", "one", "s", 1, 1, "d"), (103, "long word " * 50_000, "two", "s", 1, 1, "d")]
    rows += [(104, "é", "two", "s", 1, 1, "d"), (None, "no id", "z", "s", 1, 1, "d"), rows[3], rows[3], (7, "other text", "z", "s", 2, 1, "d")]
    return spark.createDataFrame(rows, DOCUMENTS)


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climbed(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each leaf what lies before and after it on every level."""
    steps, leaves = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
        for k, pair in enumerate(pairs):
            for side in range(len(pair)):
                for leaf in leaves[2 * k + side]:
                    steps[leaf].append(("".join(pair[:side]), "".join(pair[side + 1 :])))
        leaves = [sum(leaves[k : k + 2], []) for k in range(0, len(leaves), 2)]
        nodes = [digest(*pair) for pair in pairs]
    return nodes[0], steps


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_trees_built_by_hand(documents, levels, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    trees = defaultdict(list)
    for row in documents.collect():
        leaf = digest(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])
        trees[row["lang"]].append((row["doc_id"] is not None, row["doc_id"] or 0, leaf))
    names = sorted(trees, key=lambda name: (name is not None, name or ""))
    below = {name: climbed([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root, above = climbed([below[name][0] for name in names])
    expected = []
    for name, upper in zip(names, above, strict=True):
        for (known, key, leaf), steps in zip(sorted(trees[name]), below[name][1], strict=True):
            expected.append((key if known else None, leaf, below[name][0], root, [*steps, *upper]))
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["steps"]]) for r in merkle.merkle_manifest(documents, FIELDS, "lang", ["doc_id"]).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_changed_rows_no_longer_lead_to_the_root(documents):
    changed = F.when(F.col("doc_id") == 9, "made up change").otherwise(F.col("text"))
    received = documents.withColumn("received", merkle.row_digest(["doc_id", "source", "lang", "n_chars", changed]))
    rows = merkle.proof_report(received, FIELDS, "lang", "doc_id", "received").collect()
    assert len(rows) == documents.count()
    assert {r["doc_id"] for r in rows if not r["verified"]} == {9}


def test_token_files_hold_every_document_in_order(spark, documents, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(documents, folder, default_tokenizer())
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    ids = [r["doc_id"] for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    whole = Tokenizer.from_file(default_tokenizer())
    expected = [(r["doc_id"], [*whole.encode(r["text"] or "", add_special_tokens=False).ids, 1]) for r in documents.collect()]
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows), key=str) == sorted(expected, key=str)
    one = token_files.token_file_report(documents).where("doc_id = 104").first()
    known = dict(expected)[104]
    assert (one["n_tokens"], one["ids_crc32"]) == (len(known), zlib.crc32(struct.pack(f"<{len(known)}I", *known)))


def test_hard_negatives_equal_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)  # several blocks, so that their best rows have to be merged
    draw = random.Random(2)
    rows = [(k, [draw.gauss(0.2, 0.3) for _ in range(6)], draw.randrange(4)) for k in range(300)]
    rows += [(300 + k, rows[10][1], k % 3) for k in range(80)]  # one vector very often, under several labels
    odd = [(401, None, 1), (402, [0.1, None], 1), (403, [float("nan")] * 6, 1), (404, [float("inf")] * 6, 1), (405, rows[0][1], None), (None, rows[0][1], 1)]
    others = [(400, [-1.0] * 6, 9), (406, [], 1), (410, [0.5, 0.5], 2)]  # no other row of the label, no components, fewer components
    table = spark.createDataFrame([(*r, 1, 2) for r in [*rows, *odd, *others]], "vec_id long, embedding array<double>, label int, row long, slot int")
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))

    sound = rows + others
    whole = np.array([[*[math.floor(256 * x) for x in vector], *[0] * (6 - len(vector))] for _, vector, _ in sound])
    scores = (whole @ whole.T).tolist()
    expected = []
    for a, (anchor, _, label) in enumerate(sound):
        if anchor % 10:
            continue
        order = sorted(range(len(sound)), key=lambda k: (-scores[a][k], sound[k][0]))
        for p in [k for k in order if k != a and sound[k][2] == label][:5]:
            high = scores[a][p]
            found = [k for k in order if sound[k][2] != label and 50 * high <= 100 * scores[a][k] <= 95 * high][:3]
            expected += [(anchor, sound[p][0], rank, sound[k][0], high, scores[a][k]) for rank, k in enumerate(found, 1)]
    assert expected and got == sorted(expected)


def test_scores_of_huge_components_stay_exact():
    large = np.array([[2.0**40 + 1, 3.0]])
    assert hard_negatives._scores(large, large)[0][0] == (2**40 + 1) ** 2 + 9


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [merkle.merkle_manifest(none, FIELDS, "lang", ["doc_id"]), token_files.token_file_report(none)]
    results.append(hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0))
    assert [r.count() for r in results] == [0, 0, 0]
