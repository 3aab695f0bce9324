"""Sampled SentencePiece encodings without replacement, and their decoding.

A text's segmentations into vocabulary pieces form a lattice. Gumbel top-k draws
``k`` distinct ones: every segmentation gets its log-probability plus Gumbel
noise, and the ``k`` highest are returned. The noise is never drawn for all of
them. As in A-star search, a node stands for all paths through it and
carries the maximum of their perturbed values, drawn given its parent's; the
search always opens the highest node, so paths come out in order.

The lattice never crosses the start of a word, so its transition probabilities are
computed once for each distinct word of a batch, on arrays.

The model's scores are the ranks of its merges. They become probabilities by
Zipf's law: a piece's probability is in proportion to the inverse of its rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.shingles import _powers, mix

SPACE, NEWLINE = ord("▁"), ord("\n")
#: Stands for a literal "▁" in a text, which has to be spelled in bytes to differ from a space.
LITERAL = 0x110000
SLOT_BITS = 20
SCHEMA = "doc_id {}, sample int, log_prob double, perturbed double, log_inclusion double, n_pieces int, pieces array<int>"


@dataclass
class Vocabulary:
    """Pieces, by hashes of their beginnings, and the ids that spell single bytes."""

    keys: np.ndarray  # of all beginnings of pieces, sorted
    piece: np.ndarray  # the piece that a beginning is, or -1
    chance: np.ndarray
    bytes_: np.ndarray
    byte_chance: float
    spelled: list[bytes]
    longest: int
    slots: np.ndarray = field(init=False)
    crowded: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        at = (self.keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.slots[at] = np.arange(len(at))
        self.crowded = np.bincount(at, minlength=1 << SLOT_BITS) > 1

    @staticmethod
    def load(model_path: str) -> Vocabulary:
        """Read a model with byte pieces; pieces may not run over the start of a word or a line."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        n = model.get_piece_size()
        text = [model.id_to_piece(i) for i in range(n)]
        single = {int(text[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if len(single) < 256 or any("▁" in text[i].lstrip("▁") or "\n" in text[i] for i in plain):
            raise ValueError("the model needs byte pieces, and none that spans the start of a word or a line")
        plain.sort(key=lambda i: -model.get_score(i))
        total = np.log(len(plain)) + 0.5772
        lengths = np.array([len(text[i]) for i in plain])
        points = np.zeros((len(plain), lengths.max()), np.int64)
        for row, i in zip(points, plain):
            row[: len(text[i])] = [ord(c) for c in text[i]]
        at, key, starts, whole = np.arange(len(plain)), np.zeros(len(plain), np.uint64), [], []
        for size in range(lengths.max()):
            at = at[lengths[at] > size]
            key[at] = next_key(key[at], points[at, size])
            starts.append(key[at])
            whole.append(at[lengths[at] == size + 1])
        keys, whole = np.unique(np.concatenate(starts)), np.concatenate(whole)
        place = np.searchsorted(keys, key[whole])
        piece, chance = np.full(len(keys), -1), np.zeros(len(keys))
        piece[place], chance[place] = np.array(plain)[whole], 1 / ((whole + 1) * total)
        spelled = [t.replace("▁", " ").encode() for t in text]
        for b, i in single.items():
            spelled[i] = bytes([b])
        return Vocabulary(keys, piece, chance, np.array([single[b] for b in range(256)]), 1 / (len(plain) * total), spelled, int(lengths.max()))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of beginnings in ``keys``, or -1."""
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at = self.slots[slot].astype(np.int64)
        shared = np.flatnonzero(self.crowded[slot])
        at[shared] = np.minimum(np.searchsorted(self.keys, keys[shared]), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def decode(self, pieces: np.ndarray) -> str:
        """The text that a sequence of pieces spells, without the space put before it."""
        return b"".join([self.spelled[i] for i in pieces.tolist()]).decode("utf-8", "replace")[1:]


def next_key(key: np.ndarray, point: np.ndarray) -> np.ndarray:
    return mix((key + point.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def points_of(text: str) -> np.ndarray:
    """Code points with spaces as "▁" and one before the text; an empty text has none."""
    if not text:
        return np.zeros(0, np.int64)
    points = np.frombuffer((" " + text).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points[points == SPACE] = LITERAL
    points[points == 32] = SPACE
    return points


def uniform(seed: np.ndarray, stream: int, at: np.ndarray) -> np.ndarray:
    """Draws in (0, 1) that depend on the row's seed, the stream and the position alone."""
    bits = mix(mix(seed + np.uint64(stream)) + at.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


class Lattices:
    """Transition probabilities for every position of the distinct words of some texts.

    ``chance[p, n]`` is the probability that the piece at p has n + 1
    characters, given that the word ends where it does.
    """

    def __init__(self, texts: list[np.ndarray], vocabulary: Vocabulary) -> None:
        self.points, self.vocabulary = np.concatenate(texts), vocabulary
        points, n = self.points, len(self.points)
        first = np.zeros(n + 1, bool)
        self.text_starts = np.cumsum([0, *map(len, texts)])
        first[1:n] = (points[1:] == SPACE) & (points[:-1] != SPACE) | (points[1:] == NEWLINE) | (points[:-1] == NEWLINE)
        first[self.text_starts] = True
        cuts = np.flatnonzero(first)
        self.word_start, ends = cuts[:-1], cuts[1:]
        powers, inverse = _powers(1 << max(16, n.bit_length()))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((points.astype(np.uint64) + np.uint64(1)) * powers[:n])])
        hashes = mix((sums[ends] - sums[self.word_start]) * inverse[self.word_start])
        _, where, word = np.unique(hashes, return_index=True, return_inverse=True)
        lengths = (ends - self.word_start)[where]
        by_length = np.argsort(-lengths, kind="stable")
        place = np.empty(len(where), np.int64)
        place[by_length] = np.arange(len(where))
        self.lengths, where = lengths[by_length], where[by_length]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.word = place[word]
        inside = np.arange(self.lengths.sum()) - np.repeat(self.starts, self.lengths)
        self.letters = points[np.repeat(self.word_start[where], self.lengths) + inside]
        self.left = np.repeat(self.lengths, self.lengths) - inside
        self._look_up()
        self._weigh()

    def _look_up(self) -> None:
        v, n = self.vocabulary, len(self.letters)
        pieces = []
        at, keys = np.arange(n), np.zeros(n, np.uint64)
        for size in range(v.longest):
            on = self.left[at] > size
            at, keys = at[on], next_key(keys[on], self.letters[at[on] + size])
            found = v.find(keys)
            on = found >= 0
            at, keys, found = at[on], keys[on], found[on]
            whole = v.piece[found] >= 0
            pieces.append((at[whole], found[whole]))
        # No wider than the longest piece that occurs.
        width = max((size for size, (where, _) in enumerate(pieces, 1) if len(where)), default=1)
        self.chance, self.piece = np.zeros((n, width)), np.full((n, width), -1, np.int32)
        for size, (where, found) in enumerate(pieces[:width]):
            self.piece[where, size], self.chance[where, size] = v.piece[found], v.chance[found]
        spelled = np.flatnonzero(self.chance[:, 0] == 0)
        letters = self.letters[spelled]
        self.chance[spelled, 0] = v.byte_chance ** (1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))
        self.piece[spelled[letters < 0x80], 0] = v.bytes_[letters[letters < 0x80]]

    def _weigh(self) -> None:
        """From each word's end back to its start, weigh pieces by what can follow them."""
        after = np.zeros((len(self.lengths), self.chance.shape[1]))
        after[:, 0] = 1
        counts = np.cumsum(np.bincount(self.lengths)[::-1])[::-1] if len(self.lengths) else []
        for back in range(1, len(counts)):
            m = counts[back]
            p = self.starts[:m] + self.lengths[:m] - back
            joint = self.chance[p] * after[:m]
            total = joint.sum(1, keepdims=True)
            self.chance[p] = joint / total
            after[:m, 1:] = after[:m, :-1] / total  # relative to this position, so that long words don't underflow
            after[:m, 0] = 1
        self.sums = np.cumsum(self.chance, axis=1)
        self.sums /= self.sums[:, -1:]

    def walk(self, words: np.ndarray, skip: np.ndarray, seeds: np.ndarray, stream: int) -> tuple[np.ndarray, ...]:
        """Sample the rest of each word after ``skip`` characters.

        Returns, in order, the lattice position and size of each piece, and the number of pieces of each word.
        """
        spot = self.starts[self.word[words]] + skip
        end = self.starts[self.word[words]] + self.lengths[self.word[words]]
        base = self.word_start[words] + skip - spot - self.text_starts[np.searchsorted(self.text_starts, self.word_start[words], "right") - 1]
        live, steps, count = np.flatnonzero(spot < end), [], np.zeros(len(words), np.int64)
        while len(live):
            p = spot[live]
            size = (self.sums[p] <= uniform(seeds[live], stream, base[live] + p)[:, None]).sum(1)
            steps.append((live, p, size))
            count[live] += 1
            spot[live] = p + size + 1
            live = live[spot[live] < end[live]]
        offset = np.cumsum(count) - count
        places, sizes = np.empty(count.sum(), np.int64), np.empty(count.sum(), np.int64)
        for k, (live, p, size) in enumerate(steps):
            places[offset[live] + k], sizes[offset[live] + k] = p, size
        return places, sizes, count


@dataclass
class Path:
    """One sampled path from where it leaves its parent (path, step, size and place of the piece taken there); ``value`` holds the best perturbed value beside the path at each step."""

    parent: tuple[int, int, int, int] | None
    places: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    before: np.ndarray
    value: np.ndarray
    log_prob: float
    perturbed: float


def beside(before: np.ndarray, mass: np.ndarray, ceiling: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Maximum of the perturbed values of all paths that leave here, given that it lies below ``ceiling``."""
    with np.errstate(divide="ignore", over="ignore"):
        location = before + np.log(np.where(mass > 1e-12, mass, 0))
        return np.where(np.isfinite(location), location - np.log(np.exp(np.minimum(location - ceiling, 700)) - np.log(draws)), -np.inf)


def sample(texts: list[str], seeds: np.ndarray, k: int, vocabulary: Vocabulary) -> list[list[tuple[float, float, float, np.ndarray]]]:
    """For each text up to ``k`` distinct segmentations by descending perturbed value: log-probability, perturbed value, log inclusion probability, pieces."""
    lattices = Lattices([points_of(t) for t in texts], vocabulary)
    bounds = np.searchsorted(lattices.word_start, lattices.text_starts)
    top = -np.log(-np.log(uniform(seeds, 1, np.zeros(len(texts)))))
    requests = [(i, None, bounds[i], 0, 0.0, g) for i, g in enumerate(top.tolist())]
    paths: list[list[Path]] = [[] for _ in texts]
    for turn in range(k):
        extend(lattices, bounds, seeds, requests, 10 * turn + 2, paths)
        if turn + 1 < k:
            requests = [r for i, own in enumerate(paths) if (r := branch(lattices, i, own, int(seeds[i]), 10 * turn + 5))]
    return [finished(own, lattices) for own in paths]


def extend(lattices: Lattices, bounds: np.ndarray, seeds: np.ndarray, requests: list, stream: int, paths: list[list[Path]]) -> None:
    """Complete all requested paths at once. A request: text, parent node, first word, characters to skip, log-probability so far, perturbed value."""
    if not requests:
        return
    text, _, word, skipped, so_far, ceiling = (np.array([r[f] for r in requests]) if f != 1 else None for f in range(6))
    counts = bounds[text + 1] - word
    offset = np.cumsum(counts) - counts
    words = np.arange(counts.sum()) - np.repeat(offset - word, counts)
    skip = np.zeros(len(words), np.int64)
    skip[offset[counts > 0]] = skipped[counts > 0]
    places, sizes, per_word = lattices.walk(words, skip, np.repeat(seeds[text], counts), stream)
    ends = np.concatenate([[0], np.cumsum(per_word)])[np.concatenate([offset, [len(words)]])]
    per_path = np.diff(ends)
    chance = lattices.chance[places, sizes]
    logs = np.cumsum(np.log(chance))
    whole = np.concatenate([[0.0], logs])
    before = whole[:-1] - np.repeat(whole[ends[:-1]] - so_far, per_path)
    at = np.arange(len(places)) - np.repeat(ends[:-1], per_path)
    value = beside(before, 1 - chance, np.repeat(ceiling, per_path), uniform(np.repeat(seeds[text], per_path), stream + 1, at))
    of_word = np.repeat(words, per_word)
    log_prob = whole[ends[1:]] - whole[ends[:-1]] + so_far
    for r, (i, parent, *_), a, b in zip(range(len(requests)), requests, ends[:-1].tolist(), ends[1:].tolist()):
        paths[i].append(Path(parent, places[a:b], sizes[a:b], of_word[a:b], before[a:b], value[a:b], float(log_prob[r]), float(ceiling[r])))


def branch(lattices: Lattices, text: int, own: list[Path], seed: int, stream: int) -> tuple | None:
    """Open the highest node left: choose a piece not yet taken there, and leave the rest of the node open."""
    best = max(range(len(own)), key=lambda j: own[j].value.max(initial=-np.inf))
    path = own[best]
    if not len(path.value) or not np.isfinite(ceiling := path.value.max()):
        return None
    step = int(path.value.argmax())
    place = int(path.places[step])
    taken = [path.sizes[step]] + [p.parent[2] for p in own if p.parent and p.parent[:2] == (best, step)]
    chance = lattices.chance[place].copy()
    chance[taken] = 0
    draws = uniform(np.array([seed, seed], np.uint64), stream, np.array([0, 1]))
    size = int(min(np.searchsorted(np.cumsum(chance), draws[0] * chance.sum(), "right"), np.flatnonzero(chance)[-1]))
    path.value[step] = beside(path.before[step], chance.sum() - chance[size], ceiling, draws[1])
    word = int(path.words[step])
    skip = place + size + 1 - int(lattices.starts[lattices.word[word]])
    return text, (best, step, size, place), word, skip, float(path.before[step] + np.log(chance[size])), float(ceiling)


def finished(own: list[Path], lattices: Lattices) -> list[tuple[float, float, float, np.ndarray]]:
    limit = max(p.value.max(initial=-np.inf) for p in own)
    whole: list[tuple[np.ndarray, np.ndarray]] = []
    for p in own:
        places, sizes = p.places, p.sizes
        if p.parent:
            j, step, size, place = p.parent
            # Steps count from where the parent itself left its own parent.
            head = len(whole[j][0]) - len(own[j].places) + step
            places = np.concatenate([whole[j][0][:head], [place], places])
            sizes = np.concatenate([whole[j][1][:head], [size], sizes])
        whole.append((places, sizes))
    out = []
    for p, (places, sizes) in zip(own, whole):
        gap = p.log_prob - limit
        inclusion = gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 700)))))
        out.append((p.log_prob, p.perturbed, inclusion, piece_ids(lattices, places, sizes)))
    return out


def piece_ids(lattices: Lattices, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ids of the pieces; characters outside the vocabulary are spelled in bytes."""
    ids = lattices.piece[places, sizes]
    if (ids >= 0).all():
        return ids
    parts, at = [], 0
    for i in np.flatnonzero(ids < 0).tolist():
        letter = int(lattices.letters[places[i]])
        raw = chr(SPACE if letter == LITERAL else letter).encode()
        parts += [ids[at:i], lattices.vocabulary.bytes_[list(raw)]]
        at = i + 1
    return np.concatenate([*parts, ids[at:]]).astype(np.int32)


def encoded_batches(batches: Iterator[pa.RecordBatch], k: int, vocabulary: Vocabulary, batch_chars: int) -> Iterator[pa.RecordBatch]:
    """Samples for batches of ``doc_id``, ``text`` and ``seed``. Texts are taken out of a batch for about ``batch_chars`` characters at a time, which bounds the arrays held at once."""
    for batch in batches:
        lengths = pc.utf8_length(batch["text"].cast(pa.large_string())).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // batch_chars
        for rows_of in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
            if len(rows_of):
                yield encoded(batch.slice(int(rows_of[0]), len(rows_of)), k, vocabulary)


def encoded(part: pa.RecordBatch, k: int, vocabulary: Vocabulary) -> pa.RecordBatch:
    seeds = part["seed"].to_numpy().view(np.uint64)
    found = sample([t or "" for t in part["text"].to_pylist()], seeds, k, vocabulary)
    of_row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
    flat = [s for f in found for s in f]
    sizes = np.array([len(s[3]) for s in flat])
    pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate([s[3] for s in flat]), pa.int32()))
    ranks = np.concatenate([np.arange(1, len(f) + 1) for f in found])
    numbers = [pa.array([s[j] for s in flat], pa.float64()) for j in range(3)]
    return pa.RecordBatch.from_arrays(
        [part["doc_id"].take(of_row), pa.array(ranks, pa.int32()), *numbers, pa.array(sizes, pa.int32()), pieces],
        ["doc_id", "sample", "log_prob", "perturbed", "log_inclusion", "n_pieces", "pieces"],
    )


def sampled_encodings(docs: DataFrame, model_path: str, k: int = 2, id_col: str = "doc_id", text_col: str = "text", batch_chars: int = 250_000) -> DataFrame:
    """Up to ``k`` distinct segmentations of each text, one row each.

    Returns ``doc_id``; ``sample`` from 1 by descending perturbed value;
    ``log_prob``; ``perturbed``, the log-probability with its noise;
    ``log_inclusion``, the log-probability of being among the ``k`` given
    the highest value left out; ``n_pieces`` and ``pieces``. A text with fewer
    segmentations has fewer rows; null and empty texts have one without pieces.
    Draws depend on the row's id alone, so rows that repeat an id and
    text get the same samples. Other columns are ignored.
    """
    vocabulary = Vocabulary.load(model_path)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("seed"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(batches, k, vocabulary, batch_chars)

    return rows.mapInArrow(encode, SCHEMA.format(rows.schema["doc_id"].dataType.simpleString()))


def decoded(pieces: Column, model_path: str) -> Column:
    """The text that an array of piece ids spells; null for null."""
    vocabulary = Vocabulary.load(model_path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else vocabulary.decode(np.asarray(x)))

    return decode(pieces)


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled encodings of every document, with the columns of ``sampled_encodings``."""
    return sampled_encodings(spark.read.parquet(f"{data_dir}/documents.parquet"), default_model())
