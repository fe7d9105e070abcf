"""Training-data operators against plain versions, on small rows that include odd ones.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainyard.llm.bpe_automaton import BpeAutomaton, encode_documents
from chainyard.llm.context_tree import score_texts
from chainyard.llm.embedding_dedup import similar_embeddings
from chainyard.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from chainyard.llm.near_dedup import near_duplicates
from chainyard.llm.packing import assemble, best_fit, cut, pack, token_pieces
from chainyard.llm.pii import direct_spans, personal_spans, sanitise
from chainyard.llm.quality import fit_quality, score_quality
from chainyard.llm.sharding import assign_shards
from chainyard.llm.texts import tokenizer_file
from chainyard.llm.token_store import KeyIndex, stored_documents, write_token_store

WORDS = "the river ran past seven old mills before it met the sea near a quiet harbour town".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    rows = [(0, base), (1, base), (2, base.replace(" ", "  ", 1)), (3, " ".join(base.split()[:118] + ["other", "end"])),
            (4, prose(2, 120)), (5, None), (6, ""), (7, "one two"), (8, "x" * 50_000), (9, "Mail a.b@mail.example.com now\n\n ok"),
            (None, "no id"), (11, " \t\n"), (12, "Déjà vu — 漢字 \U0001f642 é\x1c z")]
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id bigint, text string, shard string, node string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, nothing):
    rows = {r["doc_id"]: r for r in exact_duplicates(docs, keep="largest").collect()}
    assert len(rows) == 13
    assert (rows[0]["keep_id"], rows[0]["kept"], rows[0]["group_size"]) == (1, False, 2)
    assert rows[5]["keep_id"] == 6 and rows[5]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[None]["kept"] and rows[None]["keep_id"] is None
    assert {r["doc_id"] for r in drop_exact_duplicates(docs).collect()} == set(rows) - {0, 5}
    assert exact_duplicates(nothing).count() == 0


def test_one_row_stays_of_equal_texts_with_repeated_or_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (3, "d"), (3, "e")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (3, "e")])


def test_shards_fit_their_limit(docs, nothing):
    rows = assign_shards(docs, ["doc_id"], limit=2000).collect()
    size = Counter()
    for r in rows:
        size[r["shard"]] += len((r["text"] or "").encode())
    assert len(rows) == 13 and all(r["shard_bytes"] == size[r["shard"]] for r in rows)
    crowded = Counter(r["shard"] for r in rows)
    assert all(n <= 2000 or crowded[s] == 1 for s, n in size.items())
    assert assign_shards(nothing, ["doc_id"]).count() == 0


def test_direct_identifiers():
    text = "x@y.example, a+b@c.example.org 10.0.0.255 10.0.0.256; 4111 1111 1111 1111; +49 (30) 1234-567"
    assert [(k, text[s:e]) for s, k, e in direct_spans(text)] == [
        (0, "x@y.example"), (0, "a+b@c.example.org"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"), (3, "+49 (30) 1234-567")]


def test_revealing_terms_are_found_and_removed(spark, nothing):
    rows = [(i, f"{prose(i, 3)} write Zorblatt at agent@mail.example.com {prose(i + 100, 3)}") for i in range(5)]
    rows += [(i, f"write about {prose(i, 20)}") for i in range(10, 60)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    clean = {r["doc_id"]: r["text"] for r in sanitise(frame).collect()}
    assert "Zorblatt" not in clean[0] and "[EMAIL]" in clean[0] and "agent" not in clean[0]
    assert clean[10] == rows[5][1]
    assert personal_spans(nothing).count() == 0


def test_copies_do_not_change_which_terms_are_revealing(spark):
    # Names and addresses are made up for the test.
    rows = [f"{prose(i, 30)} write Zorblatt at agent@mail.example.com {prose(i + 100, 30)}" for i in range(3)]
    rows += [f"{prose(i, 30)} Quendrix {prose(i + 50, 30)}" for i in range(200, 206)]
    rows += [f"{prose(i, 30)} call Quendrix at other@mail.example.com {prose(i + 50, 30)}" for i in range(300, 303)]
    rows += [f"write or call about {prose(i, 20)}" for i in range(1000, 1060)]

    def labels(texts):
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        return [{texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] > 3}
                for r in personal_spans(frame).orderBy("doc_id").collect()]

    plain = labels(rows)
    assert plain[0] == {"Zorblatt"} and plain[9] == set()
    for copied in (0, 9, 20):
        assert labels(rows + [rows[copied]] * 400)[:len(rows)] == plain


def test_terms_of_a_shared_passage_are_examined(spark):
    # Name and address are made up for the test.
    block = f"{prose(1, 30)} write Zorblatt at agent@mail.example.com {prose(2, 30)}"
    rows = [(i, f"{prose(i, 20)} {block} {prose(i + 50, 20)}") for i in range(100, 110)]
    rows += [(i, f"write at {prose(i, 200)}") for i in range(1000, 1100)]
    clean = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all("Zorblatt" not in text for text in clean.values())


def test_revealing_terms_are_removed_in_all_texts(spark):
    # Names and addresses are made up for the test.
    rows = [(i, f"{prose(i, 3)} write Zorblatt at agent@mail.example.com {prose(i + 100, 60)} ZORBLATT, zorblatt@mail.example.com") for i in range(5)]
    rows += [(5, f"{prose(5, 20)} (Zorblatt) {prose(6, 20)}")]
    rows += [(i, f"write about {prose(i, 20)}") for i in range(10, 200)]
    clean = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all("zorblatt" not in text.lower() for text in clean.values())
    assert clean[0].count("[EMAIL]") == 2 and clean[5].startswith(prose(5, 20)) and clean[10] == rows[6][1]


def test_cut_and_best_fit():
    assert cut(1, 4) == [(0, 1)] and cut(8, 4) == [(0, 4), (4, 4)] and cut(9, 4) == [(0, 1), (1, 4), (5, 4)]
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    for rule in ("norm", "dot"):
        bins, offsets = best_fit(lengths, (100, 5, 6000 + 4000), rule=rule)
        for b in range(bins.max() + 1):
            own = np.flatnonzero(bins == b)
            assert lengths[own].sum() <= 100 and len(own) <= 5 and (lengths[own] ** 2).sum() <= 10_000
            own = own[np.argsort(offsets[own])]
            assert (offsets[own] == np.cumsum(lengths[own]) - lengths[own]).all()


def test_packed_ids_match_the_library(spark, docs, nothing):
    pieces = token_pieces(docs.where("doc_id IS NOT NULL"), "byte_bpe_50k.json", most=64, with_ids=True).cache()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(whole.setdefault(r["doc_id"], [])) and r["length"] == len(r["ids"])
        whole[r["doc_id"]] += r["ids"]
    for r in docs.where("doc_id IS NOT NULL").collect():
        assert whole[r["doc_id"]] == library.encode(r["text"] or "", add_special_tokens=False).ids + [2]
    packed = assemble(pack(pieces, tokens=64), pieces).collect()
    assert sum(len(r["ids"]) for r in packed) == sum(map(len, whole.values())) and all(len(r["ids"]) <= 64 for r in packed)
    assert pack(token_pieces(nothing, "byte_bpe_50k.json")).count() == 0


def test_key_index():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False)
    index = KeyIndex.from_bytes(KeyIndex.build(keys, np.arange(5000), np.arange(5000) * 7).to_bytes())
    found, first, start = index.lookup(keys)
    assert found.all() and (first == np.arange(5000)).all() and (start == np.arange(5000) * 7).all()
    assert sorted(index._slots_of(keys)) == list(range(5000))
    assert not index.lookup(keys + 10**12)[0].any()


def test_token_store_round_trip(spark, docs, nothing, scratch):
    write_token_store(docs, f"{scratch}/a", "word_bpe_49k.json", shard_ids=300)
    library, at = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    stored = {r["doc_id"]: r for r in stored_documents(spark, f"{scratch}/a").collect()}
    for r in sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"]):
        ids = np.array(library.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        got = stored[r["doc_id"]]
        assert (got["start"], got["n_tokens"], got["ids_crc32"]) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_automaton_encodes_as_the_library(docs):
    path = tokenizer_file("word_bpe_49k.json")
    library, automaton = Tokenizer.from_file(path), BpeAutomaton(path)
    r = random.Random(4)
    texts = ["".join(r.choice("abcdethino rs'.,!é12 \n") for _ in range(60)) for _ in range(500)] + ["a" * 2000, "x<|endoftext|>y", "ΑΣ ½ ﬁ"]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids and automaton.decode(ids) == library.decode(ids, skip_special_tokens=False)
    for row in encode_documents(docs, path).collect():
        assert row["token_ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids


def test_near_duplicates(docs, nothing):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert [found[i] for i in (0, 1, 2, 3)] == [0] * 4 and found[4] == 4
    assert found[5] == found[6] == found[11] == 5 and found[7] == 7
    assert near_duplicates(nothing).count() == 0


def test_near_copies_with_repeated_lines(spark):
    rows = []
    for i in range(30):
        line, rest = prose(2 * i, 40), prose(2 * i + 1, 80).split()
        rows.append((2 * i, " ".join([line, *rest])))
        rows.append((2 * i + 1, " ".join([line] * 20 + rest[:40] + ["other"] + rest[41:])))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_similar_embeddings(spark):
    r = np.random.default_rng(2)
    centre = r.normal(size=(40, 16))
    rows = [(i, (centre[i % 40] + r.normal(size=16) * 0.1).tolist(), i % 2) for i in range(200)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, [None] * 16, 0), (204, rows[0][1], None), (205, rows[0][1], 0)]
    got = {x["vec_id"]: x for x in similar_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    good = [x for x in rows if x[0] < 200 or x[0] == 205]
    x = np.array([g[1] for g in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.equal.outer([g[2] for g in good], [g[2] for g in good])
    links = ((x @ x.T >= 0.93) & same).sum(1) - 1
    assert sum(got[g[0]]["n_links"] for g in good) >= 0.9 * links.sum()
    assert all(got[g[0]]["n_links"] <= n for g, n in zip(good, links))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(200, 205))
    assert got[205]["component_id"] == 0


def test_base_scores_and_tree_probabilities(docs):
    rows = {r["doc_id"]: r for r in score_texts(docs.where("doc_id < 8"), F.col("doc_id") == 3).collect()}
    texts = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), b""] for r in docs.where("doc_id < 8").collect()}
    counts = Counter(w for i, ws in texts.items() if i != 3 for w in ws)
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["n_tokens"] == len(words) and rows[i]["score"] < 0
    assert rows[3]["held_out"] and rows[3]["n_known"] == sum(counts[w] > 0 for w in texts[3])
    assert rows[1]["score"] > rows[4]["score"]  # a text seen twice is likelier


def test_quality_on_held_out_rows(spark, nothing):
    rows = [(i, prose(i, 40) if i % 2 else "!! ".join(prose(i, 40).upper().split())) for i in range(400)] + [(400, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, quality int")
    model = fit_quality(frame, labels)
    scored = score_quality(frame, model).collect()
    held = [r for r in scored if r["held_out"] and r["doc_id"] < 400]
    assert len(scored) == 401 and len(held) > 40 and sum(r["predicted"] == r["doc_id"] % 2 for r in held) > 0.95 * len(held)
    assert score_quality(nothing, fit_quality(nothing, labels)).count() == 0
