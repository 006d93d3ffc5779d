"""Identify languages word by word with a linear-chain conditional random field.

Each word scores every language by its character trigrams, its first and last three bytes and the
word itself (a learned lexicon), all hashed into one weight table.  Learned transitions let
the language change between words, as in code-switched text, at a price.  Forward-backward gives
each word's probabilities; a text's language is the one with the most words.

The model is fitted on a sample bounded by the number of languages, applied to every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.llm.shingles import row_slices, text_buffer
from quillcast.session import ship_package

SAMPLE_DOCS = 1500
SAMPLE_PER_LANGUAGE = 300
SAMPLE_CHARS = 1000
FEATURES = 1 << 16
WINDOW, MARGIN = 224, 16
WORDS_AT_ONCE = 1 << 15
BATCH_BYTES = 1 << 20
UNDETERMINED = "und"

_PART = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class Crf(NamedTuple):
    """Languages, feature weights (row 0 stays 0) and transition weights."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray


class Words(NamedTuple):
    """Feature rows of the words of some texts."""

    grams: np.ndarray    # per byte of the texts
    begins: np.ndarray   # first byte of each word
    affixes: np.ndarray  # per word: prefix, suffix and whole word
    rows: np.ndarray     # per text: its first word, and the end


def _slot(x: np.ndarray, kind: int) -> np.ndarray:
    x = (x + np.uint32(kind * 0x51ED27)) * np.uint32(0x9E3779B1)
    return ((x ^ (x >> np.uint32(15))) % np.uint32(FEATURES - 1) + np.uint32(1)).astype(np.int32)


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split lower-case UTF-8 texts at everything in ASCII but letters, and hash the features."""
    part = _PART[data]
    b = np.zeros(len(data) + 4, np.uint32)
    b[2:-2] = np.where(part, 0, data)
    solid = ~part
    first = solid.copy()
    first[1:] &= part[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    first[edges] = solid[edges]
    last = solid.copy()
    last[:-1] &= part[1:] | first[1:]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last)
    code = (b[1:-3] << np.uint32(16)) | (b[2:-2] << np.uint32(8)) | b[3:-1]
    grams = np.where(part, 0, _slot(code, 1))
    three = lambda at: (b[at + 2] << np.uint32(16)) | (b[at + 3] << np.uint32(8)) | b[np.minimum(at + 4, len(b) - 1)]
    if len(begins):
        whole = np.add.reduceat(np.where(part, 0, grams.astype(np.uint32) * (code | np.uint32(1))), begins, dtype=np.uint32)
        affixes = np.stack([_slot(three(begins), 2), _slot(three(np.maximum(begins, ends - 2)), 3), _slot(whole, 4)], axis=1)
    else:
        affixes = np.zeros((0, 3), np.int32)
    return Words(grams, begins, affixes, np.searchsorted(begins, offsets))


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language."""
    scores = np.zeros((len(words.begins), weights.shape[1]), np.float32)
    bounds = np.append(words.begins, len(words.grams))
    for lo in range(0, len(scores), WORDS_AT_ONCE):
        hi = min(lo + WORDS_AT_ONCE, len(scores))
        grams = words.grams[bounds[lo]:bounds[hi]]
        scores[lo:hi] = np.add.reduceat(weights[grams], bounds[lo:hi] - bounds[lo], axis=0) + weights[words.affixes[lo:hi]].sum(axis=1)
    return scores


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of padded sequences ``[time, sequence, language]``: marginals, and the forward and backward terms."""
    potential = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    forward[0] = potential[0] / potential[0].sum(axis=1, keepdims=True)
    for t in range(1, len(potential)):
        step = forward[t - 1] @ move * potential[t]
        forward[t] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(potential) - 2, -1, -1):
        step = (potential[t + 1] * backward[t + 1]) @ move.T
        backward[t] = np.where((t + 1 < lengths)[:, None], step / step.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), forward, potential * backward


def word_probabilities(words: Words, model: Crf) -> np.ndarray:
    """Language probabilities of every word.

    Long texts are read in windows that overlap; a word's probabilities come from the window in which
    it has at least ``MARGIN`` words on either side, by which far context has faded.
    """
    scores = emissions(words, model.weights)
    out = np.zeros_like(scores)
    counts = np.diff(words.rows)
    windows = -(-counts // WINDOW)
    text = np.repeat(np.arange(len(counts)), windows)
    core = words.rows[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
    core_end = np.minimum(core + WINDOW, words.rows[text + 1])
    lo, hi = np.maximum(core - MARGIN, words.rows[text]), np.minimum(core_end + MARGIN, words.rows[text + 1])
    lengths = hi - lo
    order = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[order], [0, 9, 25, 65, 129, WINDOW + 2 * MARGIN + 1])
    for a, z in zip(bounds[:-1], bounds[1:], strict=True):
        for at in range(a, z, 2048):
            own = order[at:min(at + 2048, z)]
            time = np.arange(lengths[own].max())[:, None]
            index = np.minimum(lo[own] + time, hi[own] - 1)
            marginals = forward_backward(scores[index], lengths[own], model.transitions)[0]
            keep = (lo[own] + time >= core[own]) & (lo[own] + time < core_end[own])
            out[index[keep]] = marginals[keep]
    return out


def fit_crf(texts: list[str], langs: list[str], epochs: int = 4, length: int = 24, seed: int = 11) -> Crf:
    """Fit by stochastic gradient ascent on the likelihood of short word sequences.

    Half of the sequences are continued with words of another text, so that transitions between
    languages are seen.
    """
    labels, y = np.unique(langs, return_inverse=True)
    n, rng = len(labels), np.random.default_rng(seed)
    words = read_words(*text_buffer(pa.array([t.lower() for t in texts], pa.string())))
    starts = np.concatenate([np.arange(a, b - length // 2, length) for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]
                            or [np.zeros(0)]).astype(np.int64)
    starts = np.concatenate([starts, words.rows[:-1][np.diff(words.rows) > 0]])
    owner = np.searchsorted(words.rows, starts, "right") - 1
    spans = np.diff(np.r_[words.begins, len(words.grams)])
    weights, transitions = np.zeros((FEATURES, n), np.float32), np.zeros((n, n), np.float32)
    square, t_square = np.full((FEATURES, n), 1e-2, np.float32), np.full((n, n), 1e-2, np.float32)
    for _ in range(epochs):
        for own in np.array_split(rng.permutation(len(starts)), max(1, len(starts) // 256)):
            if not len(own):
                continue
            first, second = own, rng.permutation(own)
            cut = np.where(rng.random(len(own)) < 0.5, rng.integers(1, length, len(own)), length)
            time = np.arange(length)[:, None]
            late = time >= cut
            index = np.where(late, starts[second] + time - cut, starts[first] + time)
            text = np.where(late, owner[second], owner[first])
            inside = index < words.rows[text + 1]
            lengths = np.where(inside.all(axis=0), length, inside.argmin(axis=0))
            inside = time < lengths
            index = np.where(inside, index, 0)
            used, back = np.unique(index, return_inverse=True)
            back = back.reshape(index.shape)
            flat = np.concatenate([np.arange(words.begins[w], words.begins[w] + spans[w]) for w in used])
            word_of = np.repeat(np.arange(len(used)), spans[used])
            scores = np.stack([np.bincount(word_of, weights[words.grams[flat], c], len(used)) for c in range(n)], axis=1)
            scores = (scores + weights[words.affixes[used]].sum(axis=1)).astype(np.float32)
            marginals, forward, backward = forward_backward(scores[back], lengths, transitions)
            truth = np.eye(n, dtype=np.float32)[y[text]]
            gap = np.where(inside[:, :, None], truth - marginals, 0.0).reshape(-1, n)
            gap = np.stack([np.bincount(back.ravel(), gap[:, c], len(used)) for c in range(n)], axis=1)
            rows = np.concatenate([words.grams[flat], words.affixes[used].ravel()])
            per = np.concatenate([word_of, np.repeat(np.arange(len(used)), 3)])
            slope = np.stack([np.bincount(rows, gap[per, c], FEATURES) for c in range(n)], axis=1).astype(np.float32) / len(own)
            slope[0] = 0
            square += slope * slope
            weights += 0.2 * slope / np.sqrt(square) - 1e-5 * weights
            pair = forward[:-1, :, :, None] * np.exp(transitions - transitions.max()) * backward[1:, :, None, :]
            pair /= pair.sum(axis=(2, 3), keepdims=True)
            seen = (truth[:-1, :, :, None] * truth[1:, :, None, :] - pair) * inside[1:, :, None, None]
            t_slope = seen.sum(axis=(0, 1)) / len(own)
            t_square += t_slope * t_slope
            transitions += (0.2 * t_slope / np.sqrt(t_square)).astype(np.float32)
    return Crf(labels.tolist(), weights, transitions)


def _predict(batches: Iterator[pa.RecordBatch], model: Crf) -> Iterator[pa.RecordBatch]:
    """Append ``lang_pred`` and ``score`` to rows whose first columns are the text and whether it has a letter."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(0))
        for at, end in row_slices(offsets, BATCH_BYTES):
            words = read_words(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
            totals = np.vstack([np.zeros((1, len(model.labels))), np.cumsum(word_probabilities(words, model), axis=0, dtype=np.float64)])
            shares = totals[words.rows[1:]] - totals[words.rows[:-1]]
            part = batch.slice(at, end - at)
            whole = shares.sum(axis=1)
            known = part.column(1).to_numpy(zero_copy_only=False) & (whole > 0)
            best = shares.argmax(axis=1)
            names = [model.labels[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            score = np.where(known, shares[np.arange(len(best)), best] / np.maximum(whole, 1e-300), 0.0)
            yield pa.record_batch([*part.columns[2:], pa.array(names, pa.string()), pa.array(np.clip(score, 0.0, 1.0))],
                                  [*batch.schema.names[2:], "lang_pred", "score"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Crf | None:
    """Fit a model on a sample of the distinct texts of ``labelled`` (the first ``SAMPLE_CHARS`` characters of each).

    The sample is the ``SAMPLE_DOCS`` texts with the smallest hashes and, so that rare languages are
    learned too, the ``SAMPLE_PER_LANGUAGE`` such texts of every language; reruns agree.  Rows without
    a text or a language teach nothing; None if no other are left.
    """
    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .select(F.substring(text_col, 1, SAMPLE_CHARS).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("h")))
    texts = rows.select("lang", "h").distinct()
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    of_each = texts.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_PER_LANGUAGE).drop("nth")
    sample = of_each.union(texts.orderBy("h", "lang").limit(SAMPLE_DOCS)).distinct()
    rows = (rows.join(F.broadcast(sample), ["lang", "h"]).groupBy("h", "lang").agg(F.min("text").alias("text"))
            .orderBy("h", "lang").collect())
    return fit_crf([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: Crf | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the words, 0 to 1) to every row.

    A null text or one without any letter is ``und`` with score 0, as is every text without a model.
    Only the text is looked at.  Columns already named like the results are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    text = F.col(text_col)
    rows = docs.select(F.lower(text).alias("_text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_lettered"), *others)
    return rows.mapInArrow(lambda b: _predict(b, model), f"{schema}lang_pred string, score double")


def held_out(id_col: Column) -> Column:
    """A fixed third of the documents, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language after learning from those that are not held out."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
