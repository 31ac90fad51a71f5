"""Language identification by prediction by partial matching.

For each language a context tree of up to three bytes holds how often each byte followed.  A byte unseen
in a context costs an escape to the next shorter one, where the bytes already ruled out are excluded,
so every context holds a true probability distribution.  The trees are frozen after fitting, which lets
each code length be looked up; a text belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.llm.batches import append_columns

#: Bytes with a class of their own; the others share class 0 and are told apart by a flat code.
CLASSES = 96
ORDER = 3
#: Most contexts kept, the most frequent ones; a context left out uses the next shorter one.
MAX_CONTEXTS = 30_000
#: The fitting sample: so many texts of a language at most, and of a longer text a piece of at most so many bytes.
SAMPLE_TEXTS, SAMPLE_BYTES = 400, 20_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    classes: np.ndarray  # class of each byte
    contexts: np.ndarray  # row of ``bits`` for each run of three classes
    bits: np.ndarray  # (context row, next class) x language: code length in bits


def _coded(texts: list[str], classes: np.ndarray) -> np.ndarray:
    """All texts as classes, each after a run of spaces that stands for its start."""
    return classes[np.frombuffer(b"".join(b" " * ORDER + text.encode() for text in texts), np.uint8)].astype(np.int64)


def _suffixes(sequence: np.ndarray, length: int) -> np.ndarray:
    """The run of ``length`` classes before each position from ``ORDER`` on, as one number."""
    code = np.zeros(len(sequence) - ORDER, np.int64)
    for back in range(length, 0, -1):
        code = code * CLASSES + sequence[ORDER - back : len(sequence) - back]
    return code


def fit_languages(texts: dict[str, list[str]]) -> LanguageModel:
    """The model of a small sample of texts by language."""
    languages = sorted(texts)
    if not languages:
        return LanguageModel([], np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    used = sum((np.bincount(np.frombuffer("".join(texts[x]).encode(), np.uint8), minlength=256) for x in languages), np.zeros(256))
    own = np.argsort(-used, kind="stable")[: CLASSES - 1]
    classes = np.zeros(256, np.uint8)
    classes[own] = np.arange(1, CLASSES)
    sequences = [_coded(texts[x], classes) for x in languages]

    rare = 256 - len(own)
    flat = np.full(CLASSES, 1 / 256)
    flat[0] = rare / 256
    below = np.tile(flat, (len(languages), 1, 1))  # language x context of the shorter order x class
    rows_below = np.zeros(1, np.int64)  # row in ``below`` of each shorter context
    tables: list[np.ndarray] = []
    first = 0
    index = np.zeros(1, np.int64)
    for length in range(ORDER + 1):
        pairs = [_suffixes(s, length) * CLASSES + s[ORDER:] for s in sequences]
        seen, times = np.unique(np.concatenate(pairs) // CLASSES, return_counts=True)
        if len(seen) > MAX_CONTEXTS:
            seen = np.sort(seen[np.argsort(-times, kind="stable")[:MAX_CONTEXTS]])
        shorter = rows_below[seen % max(1, CLASSES ** (length - 1))]
        level = np.empty((len(languages), len(seen), CLASSES))
        for k, pair in enumerate(pairs):
            place = np.minimum(np.searchsorted(seen, pair // CLASSES), len(seen) - 1)
            pair, place = pair[seen[place] == pair // CLASSES], place[seen[place] == pair // CLASSES]
            counts = np.bincount(place * CLASSES + pair % CLASSES, minlength=len(seen) * CLASSES).reshape(-1, CLASSES)
            kinds = (counts > 0).sum(1, keepdims=True)
            total = np.maximum(counts.sum(1, keepdims=True) + kinds, 1)
            escape = np.where(kinds > 0, kinds / total, 1.0)
            left = np.where(counts > 0, 0, below[k][shorter])
            rest = left.sum(1, keepdims=True)
            level[k] = np.where(rest > 0, counts / total + escape * left / np.where(rest > 0, rest, 1), counts / np.maximum(counts.sum(1, keepdims=True), 1))
        tables.append(level)
        index = np.repeat(index[None, :], CLASSES if length else 1, 0).ravel()  # contexts unseen use the shorter one
        index[seen] = first + np.arange(len(seen))
        rows_below = np.zeros(CLASSES**length, np.int64)
        rows_below[:] = (index - first).clip(0) if length == 0 else 0
        rows_below[seen] = np.arange(len(seen))
        first += len(seen)
        below = level
    bits = -np.log2(np.concatenate(tables, axis=1))
    bits[:, :, 0] += np.log2(rare)
    return LanguageModel(languages, classes, index.astype(np.int32), np.moveaxis(bits, 0, 2).reshape(-1, len(languages)).astype(np.float32))


def code_lengths(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Bits each language needs for each whole text."""
    raw = [b" " * ORDER + text.encode() for text in texts]
    starts = np.cumsum([0, *map(len, raw)])
    data = model.classes[np.frombuffer(b"".join(raw), np.uint8)].astype(np.int32)
    padding = (starts[:-1, None] + np.arange(ORDER)).ravel()  # gives the first bytes a context and costs nothing
    total = np.zeros((len(texts), len(model.languages)))
    for begin in range(ORDER, len(data), 1 << 18):
        part = data[begin - ORDER : begin + (1 << 18)]
        context = (part[:-3] * CLASSES + part[1:-2]) * CLASSES + part[2:-1]
        bits = model.bits[model.contexts[context] * CLASSES + part[ORDER:]]
        free = padding[np.searchsorted(padding, begin) : np.searchsorted(padding, begin + len(bits))]
        bits[free - begin] = 0
        owner = np.searchsorted(starts, begin, "right") - 1
        last = np.searchsorted(starts, begin + len(bits), "left")
        cuts = np.maximum(starts[owner:last] - begin, 0)
        total[owner:last] += np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)
    return total


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model fitted on a bounded sample of ``labelled`` (``text, lang``).

    The sample is picked by a hash of the text, so it doesn't depend on how the rows are laid out, and
    copies count once.  It is what reaches the driver: ``SAMPLE_TEXTS`` texts a language, each of
    ``SAMPLE_BYTES`` at most.  A longer text gives a piece from a place that its hash picks.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select("lang", "text", F.xxhash64("text").alias("pick"))
    first = Window.partitionBy("lang").orderBy("pick")
    picks = usable.select("lang", "pick").distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_TEXTS)
    sample = usable.join(F.broadcast(picks.select("lang", "pick")), ["lang", "pick"]).dropDuplicates(["lang", "pick"])
    length = SAMPLE_BYTES // 4  # characters that fit whatever they are
    start = F.pmod("pick", F.greatest(F.char_length("text") - length, F.lit(0)) + 1).cast("int") + 1
    piece = F.when(F.octet_length("text") <= SAMPLE_BYTES, F.col("text")).otherwise(F.substring("text", start, F.lit(length)))
    sample = sample.select("lang", "pick", piece.alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "pick").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return fit_languages(texts)


def identify_languages(documents: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the chosen language's share of the probability.

    Only the text is looked at.  A text that is null or has no letter, or any text under a model of no
    language, gives ``und`` and 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[..., dict[str, list]]:
        def predict(texts: list[str | None]) -> dict[str, list]:
            model = shared.value
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            known = [k for k, text in enumerate(texts) if text and model.languages and any(map(str.isalpha, text))]
            if known:
                bits = code_lengths(model, [texts[k] for k in known])
                best = bits.argmin(1)
                share = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                for k, language, score in zip(known, best.tolist(), share.tolist(), strict=True):
                    names[k], scores[k] = model.languages[language], score
            return {"lang_pred": names, "score": scores}

        return predict

    return append_columns(documents, ["text"], "lang_pred string, score double", start, keep_text)


def language_report(documents: DataFrame) -> DataFrame:
    """Every document's predicted language; a quarter of them, by checksum of the id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = learn_languages(rows.where(~F.col("held_out")))
    return identify_languages(rows.drop("lang"), model, keep_text=False)
