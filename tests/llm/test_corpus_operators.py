"""Corpus operators against brute force on small tables that the tests build.

All texts, names, numbers and addresses below are made up for the tests.
"""

import collections
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skora.llm import (
    decontamination,
    graph,
    language,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    sharding,
    text_scoring,
    token_files,
    topk_search,
)
from skora.llm.tokens import Encoder, tokenizer_file
from skora.session import cut_lineage

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b + c for a in ("ka", "mo", "ti", "su") for b in ("ra", "ne", "lo", "vi") for c in ("", "n", "st", "m")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def corpus() -> list[tuple]:
    """Plain texts, copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(30, 200)) for _ in range(40)]
    shared = prose(rng, 60)
    texts += [texts[3]] * 5 + [texts[4].upper()]
    texts += [texts[5].replace("ra", "rax", 1), texts[5].replace("st ", "sty ", 1)]
    texts += [f"{prose(rng, 25)} {shared} {prose(rng, 10 + i)}" for i in range(5)]
    texts += [None, "", "   ", "\n\t ", "one", "two words", "a  b   c\n d", "é ñ ß 😀 text", "x " * 30, prose(rng, 5000)]
    return [(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, repeated rows, and columns named like those of the operators."""
    rows = [(None, "null id text", 1, 2), (None, None, 1, 2), (5, "same row twice", 1, 2), (5, "same row twice", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, score int").withColumn(
        "lang", F.lit(None).cast("string")).withColumn("spans", F.lit("x")).withColumn("row", F.lit(1))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cut_texts_encode_like_whole_ones(name):
    import pyarrow as pa

    rng = random.Random(3)
    signs = ["a", "b", "the", " ", "  ", "\n", "\n\n", "\t", ".", ",", "..", "'s", "'", "7", "é", "　", " ", "\x1c", "\x01",
             "<|endoftext|>", "😀", "́", "Σ"]
    texts = [None, ""] + ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 30))) for _ in range(800)]
    encoder = Encoder(tokenizer_file(name))
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    for _ in range(2):  # the second time from memory
        ids, starts = encoder.encode(pa.array(texts), 1)
        for text, a, b in zip(texts, starts[:-1], starts[1:]):
            assert ids[a:b].tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1], repr(text)


def test_token_files_round_trip(spark, docs, odd, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"), 1)
    back = token_files.read_token_files(spark, str(tmp_path / "ids"))
    rows = sorted(back.collect())
    tokenizer, at = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    for row, (doc_id, text, *_) in zip(rows, corpus(), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, at, len(ids), ids)
        at += len(ids)
    assert back.where("doc_id = 7").select("ids").first().ids == rows[7].ids
    token_files.write_token_files(odd, str(tmp_path / "odd"), tokenizer_file("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, str(tmp_path / "odd")).count() == 4
    token_files.write_token_files(empty, str(tmp_path / "none"), tokenizer_file("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_loses_nothing_and_wastes_little(docs, odd, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, path, 0, 64)
    places = packing.packed_documents(docs, path, 0, 64)
    rows = places.collect()
    by_sequence = collections.defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(row.length for row in rows)
    assert len(by_sequence) <= 1.1 * total / 64 + 1
    sequences = {row.sequence_id: row.ids for row in packing.packed_sequences(pieces, places).collect()}
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in corpus():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = [i for r in own for i in sequences[r.sequence_id][r.offset:r.offset + r.length]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in own[1:])
    assert packing.packed_documents(odd, path, 0, 64).count() == 4
    assert packing.packed_documents(empty, path, 0, 64).count() == 0


def test_training_sequences_hold_the_tokens_of_every_document(spark):
    texts = ["one two three " * n for n in range(1, 60)] + [None, ""]
    rows = [(min(i, 50), text) for i, text in enumerate(texts)]  # the last documents share an id
    path = tokenizer_file("byte_bpe_50k.json")
    found = packing.training_sequences(spark.createDataFrame(rows, "doc_id long, text string"), path, 0, 64).collect()
    encode = Tokenizer.from_file(path).encode
    want = collections.Counter(x for text in texts for x in [*encode(text or "", add_special_tokens=False).ids, 0])
    assert collections.Counter(x for row in found for x in row.ids) == want
    for row in found:
        assert len(row.ids) <= 64 and sum(p.length for p in row.pieces) == len(row.ids)
        for p in row.pieces:
            ids = np.array(row.ids[p.offset:p.offset + p.length], "<u4")
            assert zlib.crc32(ids.tobytes()) == p.ids_crc32


def test_ids_travel_in_two_bytes_where_the_vocabulary_allows(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    assert packing._id_type(path, 0) == "<u2" and packing._id_type(path, 1 << 16) == "<u4"
    pieces = packing.token_pieces(spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string"), path, 0, 64)
    whole = {row.doc_id: row.ids for row in pieces.collect()}
    short = {row.doc_id: bytes(row.ids) for row in packing._with_short_ids(pieces, "<u2").collect()}
    assert short == {key: np.array(ids, "<u2").tobytes() for key, ids in whole.items()}


def test_ids_are_made_and_shortened_in_one_python_worker(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(packing, "cut_lineage", kept)
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    assert packing.training_sequences(docs, tokenizer_file("byte_bpe_50k.json"), 0, 64).count() == 1
    assert [plan.count("MapInArrow") for plan in plans] == [1]


def test_histogram_packing_uses_every_length():
    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.integers(1, 257, 5000), minlength=257)
    used = np.zeros(257, int)
    for lengths, count in packing.pack_histogram(histogram, 256):
        assert sum(lengths) <= 256
        np.add.at(used, list(lengths), count)
    assert (used == histogram).all()


def smallest_capacity(sizes: list[int], shards: int) -> int:
    def needed(capacity):
        count, room = 1, capacity
        for size in sizes:
            if size > room:
                count, room = count + 1, capacity
            room -= size
        return count

    return next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)


def test_shards_are_contiguous_and_minimax(spark, odd, empty, monkeypatch):
    rng = random.Random(5)
    rows = [(g, i, rng.randrange(1, 50)) for i in range(400) for g in [rng.choice([0, 0, rng.randrange(60)])]]
    df = spark.createDataFrame(rows, "g int, id int, size long")
    for buckets in (4096, 8):  # the second needs several rounds of summaries
        monkeypatch.setattr(sharding, "SUMMARY_BUCKETS", buckets)
        placed = sharding.contiguous_shards(df, 5, "g", "id", "size").collect()
        groups = collections.Counter()
        for g, _, size in rows:
            groups[g] += size
        loads, slots, where = collections.Counter(), collections.defaultdict(list), {}
        for row in placed:
            loads[row.shard] += row.size
            slots[row.shard].append(row.slot)
            assert where.setdefault(row.g, row.shard) == row.shard
        assert max(loads.values()) == smallest_capacity([groups[g] for g in sorted(groups)], 5)
        assert [where[g] for g in sorted(where)] == sorted(where[g] for g in where)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sized = odd.withColumn("size", F.lit(3).cast("long"))
    assert sharding.contiguous_shards(sized, 3, "text", "doc_id", "size").count() == 4
    assert sharding.contiguous_shards(empty, 3, "text", "doc_id", "n_chars").count() == 0


@pytest.mark.parametrize("place", [0, 30, 59])
def test_a_large_group_leaves_no_shard_empty(spark, place):
    rng = random.Random(place)
    sizes = [rng.randrange(50, 150) for _ in range(60)]
    sizes[place] = 2 * sum(sizes) // 3  # about 40% of all
    df = spark.createDataFrame(list(enumerate(sizes)), "g int, size long").withColumn("id", F.col("g"))
    loads = collections.Counter()
    for row in sharding.contiguous_shards(df, 8, "g", "id", "size").collect():
        loads[row.shard] += row.size
    rest = sorted(loads.values())[:-1]
    assert len(loads) == 8 and max(loads.values()) == smallest_capacity(sizes, 8)
    assert rest[0] > (sum(sizes) - sizes[place]) / 7 / 2


def test_personal_data_spans(spark, odd, empty):
    text = ("mail ann.b@mail.example.org, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112; "
            "call +1 (152) 555-8590. iban GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33; phone 555-123-4567 and é "
            "a@b.c_d@e.f")
    df = spark.createDataFrame([(1, text), (2, "7" * 20000), (3, "a" * 50000 + "@"), (4, None), (5, "")], "doc_id long, text string")
    found = personal_data.find_personal_data(df)
    rows = {row.doc_id: row for row in found.collect()}
    got = [(s.kind, text[s.start:s.end]) for s in rows[1].spans]
    assert got == [("email", "ann.b@mail.example.org"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "10.0.0.255"),
                   ("card", "4111 1111 1111 1111"), ("phone", "+1 (152) 555-8590"), ("iban", "GB82 WEST 1234 5698 7654 32"),
                   ("local_phone", "555-123-4567")]
    assert all(rows[i].spans == [] for i in (2, 3, 4, 5))
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(found).collect()}
    assert masked[1].startswith("mail <EMAIL>, host <IP> not 10.0.0.256; card <CARD> not") and masked[1].endswith("é <EMAIL><EMAIL>")
    assert masked[4] is None and masked[5] == "" and masked[2] == "7" * 20000
    assert personal_data.find_personal_data(odd).count() == 4
    assert personal_data.find_personal_data(empty).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    code, spaced = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"  # made up for the test, with right check digits
    texts = [f"IBAN {code} Thanks", f"IBAN {spaced} BIC COBADEFFXXX", f"{spaced} 2024-01-01", f"NO12 345 IBAN {spaced}",
             f"REF QX12 3456 7890 {code} {code}", f"{code}1", f"A{code}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "iban"]
           for r in personal_data.find_personal_data(df).collect()}
    assert got == {0: [code], 1: [spaced], 2: [spaced], 3: [spaced], 4: [code, code], 5: [], 6: []}


def test_one_word_serves_a_list_of_numbers(spark):
    numbers = [f"555-{i}23-4567" for i in range(1, 9)]  # made up for the test
    far = "x " * 25
    texts = ["Call 555-123-4567 or 555-987-6543", f"Call {', '.join(numbers)}", "555-123-4567, 555-987-6543 (phone)",
             f"Call {far}555-123-4567{far} phone"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert got == {0: ["555-123-4567", "555-987-6543"], 1: numbers, 2: ["555-123-4567", "555-987-6543"], 3: []}


def test_top_k_matches_full_sort(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:200] = vectors[10]  # a vector that half of the table repeats
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [1.0, None] + [0.0] * 6), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for row in topk_search.exact_top_k(df, 5, F.col("id") % 10 == 0).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    codes = np.floor(vectors.astype(float) * 256).astype(int)
    assert set(got) == set(range(0, 300, 10))
    for query, found in got.items():
        scores = codes @ codes[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert found == [(i, scores[i]) for i in order]
    few = topk_search.exact_top_k(df.where("vec_id < 3"), 5, F.col("id") == 0).collect()
    assert len(few) == 2
    assert topk_search.exact_top_k(df.where("false"), 5, F.col("id") == 0).count() == 0


def test_top_k_merges_shares_of_queries_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "HELD_QUERIES", 30)
    vectors = np.random.default_rng(4).integers(-9, 9, (200, 4)).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = topk_search.exact_top_k(df, 3, F.col("id") % 2 == 0, scale=1)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    assert len(got) == 300
    for query in range(0, 200, 2):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != query][:3]
        assert [got[query, rank] for rank in (1, 2, 3)] == [(i, scores[i]) for i in order]


def test_near_duplicates_match_all_pairs(docs, odd, empty):
    sets = {}
    for doc_id, text, *_ in corpus():
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} - {()}
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[parent[i]] == parent[i] for i in parent):
            break
    got = {r.doc_id: r for r in near_duplicates.link_near_duplicates(docs, shingle=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == parent
    assert all(r.n_shingles == len(sets[i]) and r.kept == (parent[i] == i) for i, r in got.items())
    assert near_duplicates.drop_near_duplicates(docs).count() < len(sets) - 6
    assert near_duplicates.link_near_duplicates(odd).where("kept").count() == 4
    assert near_duplicates.drop_near_duplicates(odd).count() == 3
    assert near_duplicates.link_near_duplicates(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 180)] + [(7, 7), (3, 2), (2, 3), (2, 1)]
    found = {r.id: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 180)}, 1: 1, 2: 1, 3: 1}


def test_repeated_passages_match_a_scan(docs, odd, empty):
    seen, want = set(), {}
    for doc_id, text, *_ in corpus():
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 200
    assert repeated_passages.drop_repeated_passages(odd).count() == 4
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def test_rows_that_share_an_id_keep_their_own_words(spark):
    rng = random.Random(11)
    shared, own = prose(rng, 40), [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(3)]
    for key in (None, 7):
        rows = [(key, own[0]), (key, f"{shared} {own[1]}"), (key, f"{own[2]} {shared}"), (key, own[0])]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        kept = sorted(r.text for r in repeated_passages.drop_repeated_passages(docs).collect())
        # one of the two copies of the shared passage goes, and nothing else
        assert kept in (sorted([own[0], own[0], own[1], rows[2][1]]), sorted([own[0], own[0], own[2], rows[1][1]]))


def test_edited_benchmark_items_are_found(spark, empty):
    rng = random.Random(11)
    items = [(i, prose(rng, 30)) for i in range(12)] + [(90, None), (91, "short")]
    rows = []
    for i, text in items[:12]:
        letters = list(text)
        for _ in range(int(decontamination.edit_budget(np.array(len(text))))):
            at, kind = rng.randrange(len(letters)), rng.randrange(3)
            letters[at:at + 1] = [["q"], [], [letters[at], "z"]][kind]
        rows += [(i, f"{prose(rng, 20 * i)} {''.join(letters)} {prose(rng, 9)}"), (100 + i, prose(rng, 200))]
    rows += [(200, None), (201, ""), (None, items[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 500):  # the second needs several slices
        leaks = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark, slice_chars=size).collect()}
        assert leaks == {(i, i) for i in range(12)} | {(None, 0)}
    clean = {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()}
    assert clean == {100 + i for i in range(12)} | {200, 201}
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_parts_of_benchmark_items_are_found(spark):
    rng = random.Random(12)
    sentences = [[prose(rng, 18) + "." for _ in range(3)] for _ in range(4)]
    items = [(i, " ".join(s)) for i, s in enumerate(sentences)]
    edited = sentences[2][1][:50] + "q" + sentences[2][1][51:]
    parts = [" ".join(sentences[0][1:]), " ".join(sentences[1][:2]), edited, items[3][1], sentences[0][0][:decontamination.PASSAGE],
             sentences[0][0][:40]]
    rows = [(i, f"{prose(rng, 30)}\n{part}\n{prose(rng, 30)}") for i, part in enumerate(parts)] + [(9, parts[0]), (10, prose(rng, 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = sorted(decontamination.find_leaks(docs, benchmark).collect())
    assert [(r.doc_id, r.item_id, r.edits) for r in leaks] == [(0, 0, 0), (1, 1, 0), (2, 2, 1), (3, 3, 0), (4, 0, 0), (9, 0, 0)]
    for r in leaks:
        part = parts[r.doc_id % 9]
        start = dict(rows)[r.doc_id].index(part)
        assert abs(r.start - start) <= 2 and abs(r.end - start - len(part)) <= 2
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {5, 10}


def test_languages_held_out_and_mixed(spark, odd, empty):
    rng = random.Random(4)
    sounds = {"aa": ["kra", "tos", "mik"], "bb": ["lue", "oai", "sel"], "cc": ["жал", "рок", "дим"]}

    def text(lang, words):
        return " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))

    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(list(sounds) * 30)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(i, text(lang, 12), lang) for i, lang in enumerate(list(sounds) * 10)]
    fresh += [(100, f"{text('aa', 30)} {text('bb', 10)} {text('aa', 5)}", "aa"), (101, "12 — 3.", "und"), (102, None, "und"),
              (103, "", "und")]
    got = language.label_languages(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    spans = next(r.lang_spans for r in got if r.doc_id == 100)
    assert [(s.lang, s.first, s.words) for s in spans] == [("aa", 0, 30), ("bb", 30, 10), ("aa", 40, 5)]
    assert language.label_languages(odd, model).count() == 4
    assert language.label_languages(empty, model).count() == 0
    untaught = language.fit_language_model(empty)
    assert {r.lang_pred for r in language.label_languages(odd, untaught).collect()} == {"und"}


def test_labels_with_sixty_languages(spark):
    rng = random.Random(8)
    sounds = [[a + b for a in rng.sample("bcdfghjklmnpqrstvwxz", 4) for b in rng.sample("aeiouy", 3)] for _ in range(60)]

    def text(lang: int, words: int) -> str:
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(words))

    rows = [(i, text(i % 60, 300), f"l{i % 60:02}") for i in range(120)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(i, text(i, 30_000 if i == 3 else 50)) for i in range(60)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.label_languages(asked, model).collect()}
    assert sum(found[i] == f"l{i:02}" for i in range(60)) >= 58


def test_mixed_and_unlabelled_texts_stay_in_the_corpus(spark):
    rng = random.Random(6)
    sounds = {"aa": ["kra", "tos", "mik"], "bb": ["lue", "oai", "sel"], "cc": ["жал", "рок", "дим"], "dd": ["ψαλ", "θορ", "ξιδ"]}
    texts = {lang: [" ".join("".join(rng.choices(parts, k=3)) for _ in range(30)) for _ in range(20)] for lang, parts in sounds.items()}
    rows = [(10 * i + j, text, lang) for i, lang in enumerate(texts) for j, text in enumerate(texts[lang][:10])]
    rows += [(100, " ".join(texts[lang][15] for lang in texts), None), (101, "12 - 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {*range(40), 100}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_languages(spark, unlabelled, "").count() == 42


def test_best_path_matches_all_paths():
    import itertools

    rng = np.random.default_rng(3)
    first = np.array([0, 0, 5, 6, 10])
    scores = rng.normal(size=(10, 3))
    labels = language.best_path(scores, first, 0.8)
    for a, b in zip(first[:-1], first[1:]):
        def value(path):
            return sum(scores[a + i, p] for i, p in enumerate(path)) - 0.8 * sum(x != y for x, y in zip(path, path[1:]))

        assert np.isclose(value(labels[a:b]), max(map(value, itertools.product(range(3), repeat=b - a))))


def test_text_scores(docs, odd, empty):
    rows = {r.doc_id: r for r in text_scoring.score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    texts = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in corpus()}
    counts = collections.Counter(w for i, t in texts.items() if i % 4 != 1 for w in t)
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert np.isclose(rows[i].base_score, base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in counts for w in words))
        assert rows[i].score < 0
    assert text_scoring.score_texts(odd, F.lit(True)).count() == 4
    assert text_scoring.score_texts(odd, F.lit(False)).where("n_known = 0").count() == 4
    assert text_scoring.score_texts(empty, F.lit(True)).count() == 0


def test_class_probabilities_sum_to_one_and_learn():
    import pyarrow as pa

    texts = pa.array(["ba ti"] * 200)  # each token follows from those before it
    features, kind = text_scoring.history_features(*text_scoring.tokens(texts))
    weights = np.zeros((text_scoring.FEATURES, text_scoring.CLASSES), np.float32)
    before = text_scoring._log_softmax(weights, features)[np.arange(len(kind)), kind].mean()
    for _ in range(20):
        text_scoring.take_steps(weights, np.ones_like(weights), features, kind)
    after = text_scoring._log_softmax(weights, features)
    assert np.allclose(np.exp(after).sum(axis=1), 1, atol=1e-4)
    assert after[np.arange(len(kind)), kind].mean() > before / 10


@pytest.mark.parametrize("query", [sharding.shard_documents, personal_data.personal_data_report, token_files.token_file_index])
def test_digest_queries_cover_the_table(spark, query):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r.doc_id: r for r in query(spark, root).collect()}
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    if query is sharding.shard_documents:
        assert all(rows[i].size == len(t) + 1 and rows[i].text_crc32 == zlib.crc32(t) for i, t in texts.items())
    if query is personal_data.personal_data_report:
        assert any(r.n_email for r in rows.values())
        assert {r.base_sha256 for r in rows.values() if not r.spans} == {hashlib.sha256(b"").hexdigest()}


def fewest_edits(item: str, text: str) -> int:
    """Edits between ``item`` and the stretch of ``text`` most like it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_leaks_match_brute_force(spark):
    """Items too short to have reportable parts, in texts made up of edited copies of them."""
    rng = random.Random(11)
    items = ["".join(rng.choices("abcd ", k=rng.randrange(16, 63))).replace("  ", " b") for _ in range(25)]
    items += [items[0][:30] + "".join(rng.choices("abcd", k=20)) for _ in range(10)]
    texts = []
    for i in range(60):
        copy = list(rng.choice(items))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randrange(2)] = rng.choices("abcd", k=rng.randrange(2))
        texts.append("".join(rng.choices("abcd ", k=rng.randrange(40))) + "".join(copy) + "".join(rng.choices("abcd ", k=rng.randrange(40))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items)
            if fewest_edits(item, text) <= int(decontamination.edit_budget(np.array(len(item))))}
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == want and 40 < len(want) < 200


def test_many_items_with_one_opening_take_little_time():
    """A thousand questions made up with the same first words, against texts that share only these."""
    rng = random.Random(12)
    opening = "which of the following statements about the world "

    def made_up():
        return opening + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30))

    items = decontamination.Items.build(list(range(1000)), [made_up() for _ in range(1000)])
    texts = [made_up() for _ in range(40)] + [bytes(items.texts[7]).decode()]
    start = time.process_time()
    leaks = decontamination._leaks(pa.array(texts), items)
    assert [leak[:2] for leak in leaks] == [(40, 7)]
    assert time.process_time() - start < 10  # one by one, the alignments take minutes
