"""Operators against the plainest program that states their result, on many small random inputs.

All texts and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainyard.llm.bpe_automaton import encode_documents
from chainyard.llm.context_tree import score_texts
from chainyard.llm.embedding_dedup import similar_embeddings
from chainyard.llm.exact_dedup import exact_duplicates, merge_rounds
from chainyard.llm.near_dedup import near_duplicates
from chainyard.llm.pii import direct_spans, document_personal_data
from chainyard.llm.quality import FactorisationMachine
from chainyard.llm.texts import tokenizer_file
from chainyard.llm.token_store import stored_documents, write_token_store


@pytest.mark.parametrize("keep, fan_in", [("smallest", 2), ("largest", 3), ("largest", 16)])
def test_equal_texts_over_many_runs(spark, keep, fan_in):
    r = random.Random(fan_in)
    rows = [(None if r.random() < 0.1 else r.randrange(300), r.choice([None, "", "hot", "hot", str(r.randrange(60))])) for _ in range(500)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    best = min if keep == "smallest" else max
    want = []
    for text, ids in groups.items():
        kept = best([i for i in ids if i is not None], default=None)
        want += [(i, kept, len(ids), i == kept, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(11)
    assert sorted(map(repr, map(tuple, exact_duplicates(docs, keep=keep, fan_in=fan_in).collect()))) == sorted(map(repr, want))


def test_rounds_follow_from_the_runs():
    assert [merge_rounds(n, 16) for n in (0, 1, 16, 17, 256, 257)] == [1, 1, 1, 2, 2, 3]


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[::-1]]
    doubled[1::2] = [sum(divmod(2 * d, 10)) for d in doubled[1::2]]
    return sum(doubled) % 10 == 0


def test_identifiers_by_their_patterns():
    digits = lambda found: re.sub("[^0-9]", "", found)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    r, found = random.Random(5), [0] * 4
    for letters in ("a@.-+1é ", "0129....", "0123456789 -", "+12(). -5"):
        for _ in range(5000):
            text = "".join(r.choice(letters) for _ in range(r.randrange(45)))
            want = sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(rules)
                          for m in re.finditer(pattern, text) if valid(m[0]))
            assert direct_spans(text) == want, text
            for _, kind, _ in want:
                found[kind] += 1
    assert min(found) > 100


def tree_scores(texts: dict[int, str], held: set[int], depth: int) -> dict[int, float]:
    """Log10 probabilities of a context tree kept as one dictionary of bit counts."""
    def decisions(text):
        data = bytes(depth) + b" ".join([*text.encode().lower().split(), b""]) + b"\n"
        for at in range(depth, len(data)):
            node = 1
            for k in range(7, -1, -1):
                bit = data[at] >> k & 1
                yield data[at - depth:at], node, bit
                node = 2 * node + bit

    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for i, text in texts.items():
        for context, node, bit in decisions(text) if i not in held else ():
            for length in range(depth + 1):
                suffix = context[depth - length:]
                counts[suffix, node][bit] += 1
                if length:
                    children[suffix[1:], node].add(suffix)

    def estimate(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    weighted = {}
    for context, node in sorted(counts, key=lambda c: -len(c[0])):
        own = estimate(*counts[context, node])
        longer = sum(weighted[c, node] for c in children[context, node])
        weighted[context, node] = own if len(context) == depth else np.logaddexp(own, longer) - math.log(2)

    def chance(context, node, length=0):
        zeros, ones = counts.get((context[depth - length:], node), (0, 0))
        one = (ones + 0.5) / (zeros + ones + 1)
        if length == depth:
            return one
        own = math.exp(estimate(zeros, ones) - math.log(2) - weighted.get((context[depth - length:], node), 0.0))
        return own * one + (1 - own) * chance(context, node, length + 1)

    return {i: sum(math.log10(p if bit else 1 - p) for context, node, bit in decisions(text) for p in [chance(context, node)])
            for i, text in texts.items()}


def test_identifiers_are_counted_by_kind(spark, scratch):
    # Addresses and numbers made up for the test.
    texts = ["call +1 202 555 0147 or 10.0.0.7", "a@b.org, c@d.org and 10.0.0.8", "4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = document_personal_data(spark, scratch).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 1, 0, 1), (1, 2, 1, 0, 0), (2, 0, 0, 1, 0), (3, 0, 0, 0, 0)]


def test_context_tree_scores(spark):
    r = random.Random(6)
    texts = {i: " ".join(r.choice(["river", "rivers", "Mill", "mé", "a"]) for _ in range(r.randrange(12))) for i in range(20)}
    frame = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    want = tree_scores(texts, {3, 4}, depth=3)
    for row in score_texts(frame, F.col("doc_id").isin(3, 4), depth=3).collect():
        assert row["score"] == pytest.approx(want[row["doc_id"]], abs=1e-5)


def test_classes_of_similar_texts(spark):
    r = random.Random(7)
    texts = []
    for _ in range(25):
        words = [f"w{r.randrange(400)}" for _ in range(r.randrange(5, 150))]
        for _ in range(r.randrange(1, 6)):
            texts.append(" ".join(words))
            words = list(words)
            words[r.randrange(len(words))] = f"w{r.randrange(400)}"
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    classes = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == dict(enumerate(classes))


def test_pair_sum_of_the_quality_model():
    r = np.random.default_rng(8)
    x, weights, vectors = r.normal(size=(5, 9)), r.normal(size=9), r.normal(size=(9, 3))
    model = FactorisationMachine(np.zeros(9), np.ones(9), 0.4, weights, vectors)
    plain = [0.4 + row @ weights + sum(row[i] * row[j] * (vectors[i] @ vectors[j]) for i in range(9) for j in range(i)) for row in x]
    assert np.allclose(model.margin(x), plain)


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    path = tokenizer_file("word_bpe_49k.json")
    write_token_store(docs, f"{scratch}/none", "word_bpe_49k.json")
    assert stored_documents(spark, f"{scratch}/none").count() == 0
    assert encode_documents(docs, path).count() == score_texts(docs, F.lit(False)).count() == 0
    assert similar_embeddings(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0
