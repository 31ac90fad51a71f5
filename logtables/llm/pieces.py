"""Sampled SentencePiece segmentations, reproducible per row, and lossless decoding.

All ways to cut a word into pieces form a lattice.  A forward pass sums the weight of all paths to each
place; sampling walks back from the end, choosing each piece in proportion to the weight of the paths
through it, so a segmentation is drawn with exactly its share of the whole.  The chance at each step is
a hash of the row's key and the place in the text: the same row always gives the same pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.llm.batches import append_columns

#: Units that are cut on their own: spaces and then letters or marks, or a line end.  No piece joins letters and
#: marks, a word and the space after it, or lines; longer runs than these are cut too, which bars pieces there.
_UNIT = re.compile(r" {0,16}[^\W\d_]{1,64}| {0,16}(?:[^\w \n]|[\d_]){1,64}| {1,16}|\n")
MAX_STATES = 1_500_000
#: Codes from here on stand for characters without a piece while sampling.
BYTES = 1 << 24
UNKNOWN_WEIGHT = 1e-5
#: A factor for each character, the same on all paths, that keeps the weights of long units within a float's range.
PER_CHARACTER = 30.0


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _suffix_hashes(characters: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` characters up to each one (fewer at the start)."""
    found = np.zeros(len(characters), np.uint64)
    for back in range(min(length, len(characters))):
        factor = np.uint64(pow(0xD6E8FEB86659FD93, back, 1 << 64))
        found[back:] += (characters[: len(characters) - back] + np.uint64(0x9E3779B9)) * factor
    return found


def default_model(folder: str | None = None) -> str:
    """The piece model's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Samples and decodes pieces of one model with byte fallback.

    The model ranks its pieces by when they were merged and has no probabilities; a piece of rank r weighs
    ``(r + 10) ** -smoothing``, Zipf's law at 1.  A smaller ``smoothing`` gives more varied segmentations.
    """

    def __init__(self, path: str, smoothing: float = 1.0) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = [b""] * model.get_piece_size()
        self._byte_ids = np.zeros(256, np.int64)
        by_length: dict[int, list[tuple[str, int]]] = {}
        weights = np.zeros(model.get_piece_size())
        for k in range(model.get_piece_size()):
            name = model.id_to_piece(k)
            if model.is_byte(k):
                self.bytes_of[k] = bytes([int(name[3:5], 16)])
                self._byte_ids[int(name[3:5], 16)] = k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                text = name.replace("▁", " ")
                self.bytes_of[k] = text.encode()
                by_length.setdefault(len(text), []).append((text, k))
                weights[k] = (10.0 - model.get_score(k)) ** -smoothing * PER_CHARACTER ** len(text)
        self._weights = np.append(weights, [UNKNOWN_WEIGHT * PER_CHARACTER, 0.0])  # unknown characters; no piece
        self._tables = []
        for length in range(1, max(by_length) + 1):
            texts = by_length.get(length, [])
            hashes = _suffix_hashes(_code_points("".join(text for text, _ in texts)), length)[length - 1 :: length]
            order = np.argsort(hashes)
            self._tables.append((hashes[order], np.array([k for _, k in texts], np.int32)[order]))
        if len(self._tables) > 31:
            raise ValueError("pieces longer than 31 characters are not supported")
        self._forget()

    def _forget(self) -> None:
        self._ends: dict[str, int] = {}
        self._states = 0
        self._keys, self._before, self._ids = np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)

    def _lattice(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each place of new units its incoming pieces, as running shares of the weight of all paths to it.

        Each character is a state; a key is the state plus the running share, so all keys are sorted.
        """
        characters = _code_points("".join(units))
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        place = np.arange(len(characters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        none, unknown = len(self._weights) - 1, len(self._weights) - 2
        ids = np.full((len(characters), len(self._tables)), none, np.int32)
        for length, (hashes, known) in enumerate(self._tables, 1):
            rows = np.flatnonzero(place + 1 >= length)
            if len(hashes) and len(rows):
                found = _suffix_hashes(characters, length)[rows]
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                hit = hashes[at] == found
                ids[rows[hit], length - 1] = known[at[hit]]
        ids[ids[:, 0] == none, 0] = unknown
        share = self._weights[ids]
        paths = np.ones(len(characters))
        by_place = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1])
        for at, rows in enumerate(by_place):  # the forward pass, over all units at once
            for length in range(1, min(at, len(self._tables)) + 1):
                share[rows, length - 1] *= paths[rows - length]
            paths[rows] = share[rows].sum(1)
        state, column = np.nonzero(ids != none)
        keys = state + np.cumsum(share, 1)[state, column] / paths[state]
        last = np.append(state[1:] != state[:-1], True)
        keys[last] = state[last] + 1.0
        before = np.where(column == place[state], -1, state - column - 1 + self._states)
        ids = ids[state, column]
        bare = characters[state].astype(np.int64)
        spelled = np.where(bare < 128, self._byte_ids[np.minimum(bare, 127)], BYTES + bare)
        return keys + self._states, before, np.where(ids == unknown, spelled, ids)

    def _learn(self, units: set[str]) -> None:
        """Add the lattices of new units."""
        new = sorted(units)
        parts = [(self._keys, self._before, self._ids)]
        for begin in range(0, len(new), 20_000):
            part = new[begin : begin + 20_000]
            parts.append(self._lattice(part))
            ends = self._states + np.cumsum(np.fromiter(map(len, part), np.int64, len(part)))
            self._ends.update(zip(part, (ends - 1).tolist(), strict=True))
            self._states = int(ends[-1])
        self._keys, self._before, self._ids = (np.concatenate(column) for column in zip(*parts, strict=True))
        self._first = np.searchsorted(self._keys, np.arange(self._states), "right")

    def _choose(self, at: np.ndarray, share: np.ndarray) -> np.ndarray:
        """The incoming piece of each state whose running share is the first beyond ``share``."""
        edge, wanted, last = self._first[at], at + share, len(self._keys) - 1
        for step in (16, 8, 4, 2, 1):  # a state has fewer than 32 pieces
            ahead = np.minimum(edge + step, last + 1)
            edge = np.where(self._keys[ahead - 1] <= wanted, ahead, edge)
        return edge

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with each character that has no piece spelled in bytes."""
        if not len(ids) or ids.max() < BYTES:
            return ids.astype(np.int32)
        spelled = ([k] if k < BYTES else [*self._byte_ids[list(chr(k - BYTES).encode())]] for k in ids.tolist())
        return np.array([k for part in spelled for k in part], np.int32)

    def sample(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each whole text; ``keys`` are 64-bit row keys."""
        split = [_UNIT.findall(text) for text in texts]
        met = set().union(*split)
        if self._states > MAX_STATES:
            self._forget()
        self._learn(met.difference(self._ends))
        counts = np.array([len(units) for units in split])
        at = np.fromiter((self._ends[unit] for units in split for unit in units), np.int64, counts.sum())
        first = np.cumsum(counts) - counts
        number = np.arange(len(at)) - np.repeat(first, counts)
        chance = np.repeat(np.array(keys, np.int64).view(np.uint64), counts) + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        active = np.arange(len(at))
        lengths = np.zeros(len(at), np.int64)
        steps = []
        while len(active):
            chance = chance + np.uint64(0xD1B54A32D192ED03)
            mixed = (chance ^ (chance >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            share = (mixed >> np.uint64(40)).astype(np.float64) / (1 << 24)
            edge = self._choose(at, share)
            steps.append((active, self._ids[edge]))
            lengths[active] += 1
            at = self._before[edge]
            going = at >= 0
            active, at, chance = active[going], at[going], chance[going]
        ends = np.cumsum(lengths)
        ids = np.empty(ends[-1] if len(ends) else 0, np.int64)
        for step, (units, found) in enumerate(steps):
            ids[ends[units] - 1 - step] = found
        cuts = np.concatenate([[0], ends])[np.cumsum(counts)]
        return [self._with_bytes(part) for part in np.split(ids, cuts[:-1])]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode()


def sample_pieces(documents: DataFrame, model: str, key: str = "doc_id", smoothing: float = 1.0, seed: int = 1) -> DataFrame:
    """``documents`` with ``pieces``, the ids of a segmentation of ``text`` sampled by the row's ``key``.

    A null text gives null and an empty one no pieces.  Equal rows get equal pieces, and so do null keys.
    """

    def start() -> Callable[..., dict[str, list]]:
        pieces = Pieces(model, smoothing)

        def sample(texts: list[str | None], keys: list[int]) -> dict[str, list]:
            found = pieces.sample([text or "" for text in texts], keys)
            return {"pieces": [None if text is None else ids for text, ids in zip(texts, found, strict=True)]}

        return sample

    keyed = documents.withColumn("_key", F.xxhash64(key, F.lit(seed)))
    return append_columns(keyed, ["text", "_key"], "pieces array<int>", start).drop("_key")


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with ``text`` spelled from ``pieces``; null stays null."""

    def start() -> Callable[..., dict[str, list]]:
        pieces = Pieces(model)
        return lambda found: {"text": [None if ids is None else pieces.decode(np.array(ids, np.int32)) for ids in found]}

    return append_columns(rows, ["pieces"], "text string", start)


def piece_report(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Per document: the number and checksum of its sampled pieces and whether they decode to the very text.

    A null text counts as empty.
    """
    path = model or default_model()

    def start() -> Callable[..., dict[str, list]]:
        pieces = Pieces(path)

        def report(texts: list[str | None], keys: list[int]) -> dict[str, list]:
            whole = [text or "" for text in texts]
            found = pieces.sample(whole, keys)
            return {
                "n_pieces": [len(ids) for ids in found],
                "pieces_crc32": [zlib.crc32(ids.astype("<u4").tobytes()) for ids in found],
                "is_lossless": [pieces.decode(ids) == text for ids, text in zip(found, whole, strict=True)],
            }

        return report

    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", F.lit(1)).alias("_key"))
    added = "n_pieces bigint, pieces_crc32 bigint, is_lossless boolean"
    return append_columns(keyed, ["text", "_key"], added, start, keep_inputs=False)
