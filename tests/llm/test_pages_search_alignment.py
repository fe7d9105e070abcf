"""Page texts, reversed search and token alignment against plain versions, on small rows that include odd ones.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chainyard.llm.lexical_search import search_items
from chainyard.llm.page_text import Page, extract_main_text
from chainyard.llm.texts import tokenizer_file
from chainyard.llm.token_alignment import align_documents

WORDS = "river past Seven old mills before it met the sea near a quiet harbour town été 漢字 x1".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(words))


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("a < b", "a < b"), ("<p>One<p>two<br>three", "One two three"),
    ("<p>so<b>me</b> <i>in</i>line&nbsp;text </p>\n<p> x </p>", "some inline text x"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1 2 3"),
    ("<script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no</p> --><p>yes", "yes"),
    ("<nav>menu</nav><article><header><h1>Title</h1></header><p>Body</p><aside>by</aside><form>send</form></article>after", "Title Body"),
    ("<article>Kept<div class='post-comments'>me too</div><section id=newsletter>join</section></article>", "Kept"),
    ("<body class='has-sidebar'><header>Site</header><div class='content no-sidebar'>Text</div><div class=sideBar>x</div>", "Text"),
    ("<ul><li><a href=/>Home</a><li><a href=/b>About</a></ul><ul><li>An <a href=/c>entry</a></ul>", "An entry"),
    ("<main><p>Main</p></main><p>other</p>", "Main"), ("<p title='a > b'>quoted</p><a href=\"x", "quoted <a href=\"x"),
    ("<div>" * 3000 + "deep", "deep"), ("</p></b></article>ends", "ends"),
])
def test_page(html, text):
    assert Page(html).text == text


def test_site_templates_are_removed(spark):
    def page(i, article):
        return f"<html><body><div class=x{i}>Join our  club</div><div><p>{article}</p><p>Shared line</p></div><div><b>Call</b> us</div></body>"

    rows = [(i, "https://A.example.com/" + str(i), page(i, f"Story {i}")) for i in range(20)]
    rows += [(i, f"http://b.example.com/{i}", page(i, "One story")) for i in range(20, 40)]  # copies, no template
    rows += [(40, None, page(1, "No host")), (41, "https://a.example.com/x", None), (42, "https://a.example.com/y", ""), (None, "", "<p>x")]
    rows += [(43, "https://a.example.com/z", "<p>Another page</p>")] * 2
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "page_id bigint, url string, html string, host string, template string")
    got = defaultdict(list)
    for r in extract_main_text(frame).collect():
        assert r["n_chars"] == len(r["text"])
        got[r["page_id"]].append(r["text"])
    assert all(got[i] == [f"Story {i}"] for i in range(20))
    assert all(got[i] == ["Join our club One story Shared line Call us"] for i in range(20, 40))
    assert got[40] == ["Join our club No host Shared line Call us"] and got[41] == got[42] == [""] and got[None] == ["x"]
    assert got[43] == ["Another page"] * 2
    assert extract_main_text(frame.limit(0)).count() == 0


def ranked(docs, items, most):
    """Every score worked out one by one."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, total = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            m = 75 + 25 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, -1 if doc is None else doc, doc))
        for rank, (score, _, doc) in enumerate(sorted(scores)[:most], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_search_equals_scoring_every_document(spark, block_bytes):
    docs = [(i, prose(i % 50, i % 37)) for i in range(150)] + [(None, prose(3, 9)), (200, None), (201, " .,"), (202, "sea " * 30_000)]
    docs += [(7, prose(7, 7))]
    items = [(f"q{i}", prose(i + 500, 12)) for i in range(8)] + [("none", None), ("empty", "--"), ("unknown", "zebra"), ("twice", "sea, SEA été")]
    frame = spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id bigint, text string, rank int, doc string")
    asked = spark.createDataFrame(items + items[:1], "item_id string, text string")
    got = sorted(map(tuple, search_items(frame, asked, most=5, block_bytes=block_bytes).collect()))
    assert got == sorted(ranked(docs, items, 5), key=lambda r: r[:2])


def test_search_over_empty_tables(spark):
    docs = spark.createDataFrame([(1, "sea")], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "sea")], "item_id string, text string")
    assert search_items(docs.limit(0), items).count() == 0 and search_items(docs, items.limit(0)).count() == 0


def aligned(texts):
    """Groups and links from the two libraries, one text at a time."""
    a_side = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    shown = {}
    for b in range(256):
        shown[chr(b) if 33 <= b < 127 or 161 <= b < 173 or b > 173 else chr(256 + len([x for x in range(b) if x < 33 or 127 <= x < 161 or x == 173]))] = b
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(shown[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            rows.append((0, 0, [], []))
            continue
        ends = [{sum(len(x) for _, x in side[:n + 1]): i for n, (i, _) in enumerate(side)} for side in (a, b)]
        shared, groups, before = sorted(ends[0].keys() & ends[1].keys()), [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for at, i in side.items() if before < at <= end) for side in ends))
            before = end
        rows.append((len(a), len(b), groups, [(ends[0][e], ends[1][e]) for e in shared]))
    counts = Counter(link for *_, links in rows for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


def test_alignment_equals_the_libraries_ends(spark):
    r = random.Random(5)
    texts = [prose(i, i * 3) for i in range(40)] + ["".join(r.choice("abc é\n\t 漢1'.🙂") for _ in range(80)) for _ in range(60)]
    texts += [None, "", " ", "  two", "▁ is taken for a space", "x<|endoftext|><s> y", "a" * 3000, "no \0 end", prose(1, 3000), prose(1, 3000)]
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, key string, links int")
    got = {r["doc_id"]: tuple(r)[1:] for r in align_documents(frame.repartition(3)).collect()}
    assert [got[i] for i in range(len(texts))] == aligned(texts)
    assert align_documents(frame.limit(0)).count() == 0
