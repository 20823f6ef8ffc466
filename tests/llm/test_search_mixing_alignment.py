"""Search, source mixing and token alignment against direct computations.

All texts are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from skora.llm import lexical_search, mixing, token_alignment
from skora.llm.tokens import tokenizer_file

ITEMS = "item_id long, text string"
DOCS = "doc_id long, source string, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    """Every item's first ``k`` documents, each document scored by itself."""
    bags = [(i, collections.Counter(terms(t))) for i, _, t in docs]
    n_docs, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holders = collections.Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text))
            scores += [(-score, doc)] if score > 0 else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = [a + b for a in ("ka", "mo", "Ti", "sü", "9") for b in ("ra", "ne", "", "lo-", "VI")]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    texts += [texts[0]] * 40 + [None, "", " ... ", "kara", "kara " * 3000, "Ünknown 日本語 mone"]
    sources = ["a", "b", "b", "b", "b", "ä", "", None]
    return [(i, sources[rng.randrange(8)], t) for i, t in enumerate(texts)]


def test_search_ranks_like_scoring_every_document(spark, corpus):
    items = [(1, "Kara mone, kara!"), (2, corpus[0][2]), (3, "süra 9ra TIVI"), (4, "nowhere"), (5, ""), (6, None)]
    docs = spark.createDataFrame(corpus, DOCS).repartition(3)
    table = spark.createDataFrame(items, ITEMS)
    want = ranked(corpus, items, 7)
    assert sorted(map(tuple, lexical_search.search(docs, table, k=7).collect())) == want
    # many blocks of items, and a repeated item, change nothing
    assert sorted(map(tuple, lexical_search.search(docs, table.union(table), k=7, block_terms=20).collect())) == want


def test_search_on_odd_tables(spark, corpus):
    docs, items = spark.createDataFrame(corpus, DOCS), spark.createDataFrame([(None, "kara"), (None, "mone")], ITEMS)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    clash = spark.createDataFrame([(1, "kara", 5, "x"), (1, "kara", 5, "x"), (None, "kara", 5, "x")],
                                  "doc_id long, text string, score long, bag string")
    found = [tuple(r)[:3] for r in lexical_search.search(clash, items).collect()]
    assert found == [(None, 1, 1), (None, 2, 1)]  # items without an id are one, rows that share an id are two


def sized(corpus):
    return [(i, s, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, s, t in corpus]


def test_targets_share_the_excess_by_weight(spark):
    rows = [(1, "a", 10), (2, "b", 100), (3, "c", 890), (4, None, 0), (5, None, None)]
    found = {r.source: (r.source_size, round(r.target, 6)) for r in mixing.source_targets(
        spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()}
    # a and b stop at three times their size; the source without a name has nothing to send
    assert found == {"a": (10, 30), "b": (100, 300), "c": (890, 670), None: (0, 0)}


def test_mix_meets_its_targets_in_every_part(spark, corpus):
    docs = spark.createDataFrame(sized(corpus), "doc_id long, source string, size long")
    queued = mixing.schedule(docs.repartition(3)).cache()
    rows = sorted(mixing.mixture(queued).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(rows)))
    targets = {r.source: r.target for r in queued.collect()}
    taken = collections.Counter()
    largest = max(size for _, _, size in sized(corpus))
    for i, r in enumerate(rows):
        taken[r.source] += r.taken
        if i == len(rows) // 2:  # the sources advance together
            shares = [taken[s] / t for s, t in targets.items()]
            assert max(shares) - min(shares) <= largest / min(targets.values())
    assert all(0 <= t - taken[s] < 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(size for _, _, size in sized(corpus)))
    times = collections.Counter((r.doc_id, r.copy) for r in rows)
    assert max(times.values()) == 1 and max(c for _, c in times) <= 2
    again = mixing.mixture(mixing.schedule(docs.repartition(5)))
    assert sorted((r.doc_id, r.copy, r.taken, r.position) for r in again.collect()) == sorted(
        (r.doc_id, r.copy, r.taken, r.position) for r in rows)


def test_mix_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None, "x"), (1, None, 4, "x"), (1, None, 4, "x")],
                                 "doc_id long, source string, size long, target string")
    assert [r.taken for r in mixing.mixture(mixing.schedule(docs)).collect()] == [4, 4]
    assert mixing.mixture(mixing.schedule(docs.limit(0))).count() == 0


def aligned(texts):
    """Both tokenizers on each whole text, and a walk over their tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    rows, counts = [], collections.Counter()
    for text in texts:
        first, second = a.encode(f" {text}", add_special_tokens=False), b.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(second, map(b.id_to_piece, second))]
        if not text or b"".join(pieces) != f" {text}".encode():
            rows.append(None)
            continue
        ends_a, ends_b, at = [], [], 0
        for i in first.ids:
            ends_a.append(at := at + len(a.id_to_token(i)))  # one character for each byte
        at = 0
        for p in pieces:
            ends_b.append(at := at + len(p))
        groups, links, i, j, from_i, from_j = [], [], 0, 0, 0, 0
        while i < len(ends_a):
            links.append((first.ids[i], second[j]))
            end_a, end_b = ends_a[i], ends_b[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, x)) for x in (first.ids[from_i:i], second[from_j:j])))
                from_i, from_j = i, j
        counts.update(links)
        rows.append((len(first.ids), len(second), groups, links))
    most = collections.Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    return [(0,) * 6 + ("",) if r is None else (
        r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == most[x[1]] for x in r[3]), sum(counts[x] for x in r[3]),
        hashlib.sha256(";".join(r[2]).encode()).hexdigest()) for r in rows]


@pytest.mark.parametrize("options", [{}, {"range_bytes": 17}, {"range_bytes": 60, "broadcast_pairs": 0}])
def test_alignment_equals_a_walk_over_whole_texts(spark, options):
    rng = random.Random(3)
    bits = ["a", " ", "  ", "\n", "\t", "é", "слово", "▁", "<s>", "<|endoftext|>", "<0x41>", "日本", " ", "　",
            " ", "😀", ".", "'s", "don't", "12", "\x00", "\r\n", " x", "word", "http://x.y/z", "​"]
    texts = [None, "", " ", "  ", "a ", " a", "a", "▁", "x\n", "日本語" * 50]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    texts += [texts[20]] * 5 + [" ".join(rng.choice(["the", "cat", "sat.", "on,", "Привет"]) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = token_alignment.align_tokens(docs.repartition(3), tokenizer_file("byte_bpe_50k.json"),
                                         tokenizer_file("piece_bpe_32k.model"), **options)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == aligned(texts)


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0
