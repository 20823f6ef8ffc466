"""Language of texts, word by word.

A model holds, per language, how likely each hashed byte trigram of a word is,
and which scripts the language is written in. To label a text, the scripts of
a word first narrow its candidate languages. The word's trigrams score them,
and a Viterbi pass with a penalty for every switch turns the scores into spans
of one language each, so a quotation in another language stands out and a
borrowed word does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.llm.text import BYTE_CODES, LOWER_BYTE_CODES, SPACE, slices, words

TRIGRAMS = 1 << 16
SCORED_AT_ONCE = 1 << 20  # bytes times languages
#: first byte in UTF-8 of each range of scripts, ASCII letters aside
SCRIPTS = ((0xC3, "latin"), (0xCA, None), (0xCD, "greek"), (0xD0, "cyrillic"), (0xD5, "hebrew"), (0xD8, "arabic"),
           (0xE0, "indic"), (0xE1, "other"), (0xE2, None), (0xE3, "kana"), (0xE4, "han"), (0xEA, "hangul"), (0xEE, None))
SCRIPT_NAMES = ("latin", "greek", "cyrillic", "hebrew", "arabic", "indic", "other", "kana", "han", "hangul")
UNKNOWN = "und"


def _script_bits() -> np.ndarray:
    bits = np.zeros(256, np.int32)
    for (start, name), (stop, _) in zip(SCRIPTS, [*SCRIPTS[1:], (256, None)]):
        bits[start:stop] = 1 << SCRIPT_NAMES.index(name) if name else 0
    bits[[*range(65, 91), *range(97, 123)]] = 1
    return bits


SCRIPT_BITS = _script_bits()
_CODES = (LOWER_BYTE_CODES & np.uint64(0xFFFFFFFF)).astype(np.uint32)
_CODES[SPACE] = np.uint32(BYTE_CODES[32] & np.uint64(0xFFFFFFFF))


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The trigram bucket around each byte; A-Z count as a-z, all white space alike."""
    code = np.concatenate([_CODES[32:33], _CODES[data], _CODES[32:33]])
    mixed = code[:-2] * np.uint32(0x85EBCA6B) + code[1:-1] * np.uint32(0xC2B2AE35) + code[2:]
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-likelihoods (trigram bucket, language) and, per language, the bits of its scripts."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (word, language) of all words with a letter, their lengths in
        bytes, and the first word of each text."""
        data, starts, ends, first = words(text)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros(0, np.int64), first
        bits = np.bitwise_or.reduceat(SCRIPT_BITS[data], starts)
        grams, space = _trigrams(data), SPACE[data]
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        step = max(1, SCORED_AT_ONCE // max(1, len(self.languages)))
        edges = np.unique(np.searchsorted(starts, np.arange(0, len(data) + step, step)))
        for low, high in zip(edges[:-1], edges[1:]):
            begin, end = starts[low], starts[high] if high < len(starts) else len(data)
            weights = self.weights[grams[begin:end]]
            weights[space[begin:end]] = 0
            scores[low:high] = np.add.reduceat(weights, starts[low:high] - begin, axis=0)
        shut = (bits[:, None] & self.scripts[None, :]) == 0
        scores = np.where(shut & ~shut.all(axis=1, keepdims=True), scores - 100, scores)
        # a letter outside the ranges above makes all words of its text count
        has_letter = pc.match_substring_regex(pc.fill_null(text, ""), r"\p{L}").to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(text)), np.diff(first))
        in_range = np.bincount(row, bits > 0, len(text)) > 0
        lettered = has_letter[row] & ((bits > 0) | ~in_range[row])
        before = np.concatenate([[0], np.cumsum(lettered)])
        return scores[lettered], (ends - starts)[lettered], before[first]


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a text and a language.

    What reaches the driver is a count per language and trigram bucket, at most
    65,546 numbers for each language. Without any labelled row the model knows
    no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, text):
                names = part[lang].dictionary_encode()
                for code, name in enumerate(names.dictionary.to_pylist()):
                    data, starts, _, _ = words(part[text].filter(pc.equal(names.indices, code)))
                    total = sums.setdefault(name, np.zeros(TRIGRAMS + len(SCRIPT_NAMES), np.int64))
                    total[:TRIGRAMS] += np.bincount(_trigrams(data)[~SPACE[data]], minlength=TRIGRAMS)
                    bits = SCRIPT_BITS[data]
                    total[TRIGRAMS:] += [np.count_nonzero(bits & (1 << i)) for i in range(len(SCRIPT_NAMES))]
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])],
                                             ["lang", "at", "n"])

    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text), F.col(lang).cast("string").alias(lang))
    rows = (labelled.mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at")
            .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((TRIGRAMS + len(SCRIPT_NAMES), len(languages)))
    counts[rows["at"].to_numpy(int), np.searchsorted(languages, rows["lang"].to_numpy(str))] = rows["n"]
    grams, letters = counts[:TRIGRAMS] + smoothing, counts[TRIGRAMS:]
    share = letters / np.maximum(1, letters.sum(axis=0))
    scripts = ((share > 0.01) * (1 << np.arange(len(SCRIPT_NAMES)))[:, None]).sum(axis=0)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts.astype(np.int32))


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word that maximises the sum of scores less ``penalty``
    per switch within a text; all texts advance together, a word at a time."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
    stays = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    total = np.zeros((len(sizes), scores.shape[1]))
    for step, n in enumerate(alive):
        row, now = begin[:n] + step, total[:n]
        top = now.argmax(axis=1)
        moved = now[np.arange(n), top][:, None] - penalty
        stays[row], source[row] = now >= moved, top
        total[:n] = np.maximum(now, moved) + scores[row]
    labels = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1) if len(sizes) else np.zeros(0, int)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        row, now = begin[:n] + step, state[:n]
        labels[row] = now
        state[:n] = np.where(stays[row, now], now, source[row])
    return labels


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """Add lang_pred, score and lang_spans to each row.

    ``lang_spans`` lists (lang, first, words) for each span, counting words with
    a letter from 0. ``lang_pred`` is the language with most bytes in such words,
    ``score`` its share of them. A null text, one without letters, or a model
    without languages gives ``und``, 0 and no spans. Nothing but the text is used.
    Columns of the same names are replaced.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            scores, sizes, first = model.word_scores(batch[text])
            counts = np.diff(first)
            n_lang = len(model.languages)
            labels = best_path(scores, first, penalty) if n_lang else np.zeros(len(scores), np.int16)
            row = np.repeat(np.arange(len(counts)), counts)
            share = np.bincount(row * max(1, n_lang) + labels, sizes, len(counts) * max(1, n_lang))
            share = share.reshape(len(counts), -1)
            known = (counts > 0) & (n_lang > 0)
            best = np.where(known, share.argmax(axis=1), n_lang)
            score = np.where(known, share.max(axis=1) / np.maximum(1, share.sum(axis=1)), 0.0)
            opens = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0)) if n_lang else row[:0]
            length = np.diff(opens, append=len(row))
            spans = pa.StructArray.from_arrays(
                [pa.array(names[labels[opens]], pa.string()), pa.array(opens - first[row[opens]], pa.int64()),
                 pa.array(length, pa.int64())], ["lang", "first", "words"])
            edges = np.searchsorted(opens, first).astype(np.int32)
            out = batch
            for name, column in (("lang_pred", pa.array(names[best], pa.string())), ("score", pa.array(score)),
                                 ("lang_spans", pa.ListArray.from_arrays(edges, spans))):
                out = out.append_column(name, column)
            yield out

    docs = docs.drop("lang_pred", "score", "lang_spans")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(label, f"{fields}, lang_pred string, score double, "
                                  "lang_spans array<struct<lang:string,first:bigint,words:bigint>>")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the row belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out
    from the fit, so accuracy can be measured on it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    is_held = held_out(F.col("doc_id"), 4, 2)
    model = fit_language_model(docs.where(~is_held))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held.alias("held_out"), "lang_pred", "score")
