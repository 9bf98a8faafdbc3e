"""Sampled SentencePiece segmentations without replacement, and decoding.

A text's lattice has a node before every character and an edge for every piece that
fits there. A segmentation is a path, and its probability is the product of its
pieces' weights over all paths. Each document draws its ``samples`` best paths under
Gumbel noise, which is a sample without replacement:

1. The best path of a region of the lattice is drawn piece by piece, each piece by the
   weight of all paths behind it.
2. The rest of the region falls into smaller ones, each leaving the path at another
   node. The noise of each one's best path is drawn below that of the path taken.
3. The next sample is the best path of the region with the most noise, as in an A*
   search whose bounds are exact. So all samples of a document differ.

The noise of the first path left out gives each sample's probability of inclusion.
Random numbers depend on the document's id, the place in the text and the round alone,
so a repeated run gives the same samples.

Pieces never run over the start of a run of spaces or over a line break, so lattices
are built for distinct stretches between them, many at a time, and kept for the texts
that follow. Characters outside the vocabulary become byte pieces.

Memory is bounded by characters, not by documents: texts are sampled together up to
``SIGNS`` characters, and lattices are kept up to ``NODES`` characters, at about 110 bytes
each. A longer text is sampled by itself and a longer stretch, as in scripts without
spaces, has a lattice of its own length, so that no text is ever cut.

Edge cases: a null or empty text has one segmentation, of no pieces; a text with fewer
segmentations than ``samples`` returns all of them, with inclusion 1. Rows that share
an id and a text get equal samples. Only the id and text columns are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.token_counts import pre_tokens

SAMPLES = 2
WIDEST = 16  # characters of a piece
FLATTEN = 200  # added to a piece's rank: the larger, the less the commonest pieces stand out
SIGNS = 1_000_000  # characters sampled together
NODES, KEPT_NODES = 2_000_000, 1_000_000  # characters whose lattices are kept, and that stay when room is short
RESCALE = 32  # characters after which path weights are scaled anew

_RANDOM = np.random.default_rng(11).integers(1, 1 << 63, WIDEST, np.uint64) * np.uint64(2) + np.uint64(1)


def _noise(*parts: np.ndarray | int) -> np.ndarray:
    """Uniform numbers between 0 and 1 that depend on all parts."""
    x = np.uint64(0)
    for part in parts:
        x = (np.asarray(part).astype(np.uint64) + x + np.uint64(0x9E37_79B9)) * np.uint64(0xD6E8_FEB8_6659_FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8_FEB8_6659_FD93)
        x = x ^ (x >> np.uint64(32))
    return ((x >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)


class Vocabulary:
    """A model's pieces: their bytes for decoding, and by length for lattices."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.bytes, by_length = [], {}
        self.size = model.get_piece_size()
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            else:
                self.bytes.append(piece.replace("▁", " ").encode())
                if not (model.is_control(i) or model.is_unknown(i)) and len(piece) <= WIDEST:
                    by_length.setdefault(len(piece), []).append((piece, i, min(-model.get_score(i), self.size)))
        self.first_byte = self.bytes.index(b"\x00")
        self.signs, self.sizes = np.frombuffer(b"".join(self.bytes), np.uint8), np.array([len(x) for x in self.bytes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        # By length, the keys of all pieces and beginnings of pieces; a beginning that is no piece has the id -1.
        self.beginnings = []
        for length in range(1, max(by_length) + 1):
            found = {p[:length]: (-1, 0.0) for longer in by_length if longer > length for p, _, _ in by_length[longer]}
            found |= {p: (i, 1 / (FLATTEN + rank)) for p, i, rank in by_length.get(length, [])}
            signs = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32).reshape(-1, length)
            keys = (signs.astype(np.uint64) * _RANDOM[:length]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(keys)
            ids, weights = zip(*found.values())
            self.beginnings.append((keys[order], np.array(ids, np.int32)[order], np.array(weights)[order]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, without the encoder's first space."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        signs = self.signs[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - ends + sizes, sizes)]
        return signs.tobytes().decode("utf-8", "replace")[1:]


class Lattices:
    """The lattices of distinct stretches of text, their nodes in a row.

    ``share[node, n - 1]`` is the weight of all paths that take the piece of ``n``
    characters at a node, as a share of all paths from there; ``piece`` is its id, or
    minus a character outside the vocabulary. ``left`` counts the characters up to the end.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._clear(NODES)

    def _clear(self, nodes: int) -> None:
        self.start, self.used, self.longest = {}, 0, 0
        self.left = np.zeros(nodes, np.int32)
        self.piece, self.share = np.zeros((nodes, WIDEST), np.int32), np.zeros((nodes, WIDEST), np.float32)

    def nodes(self, stretches: list[str]) -> np.ndarray:
        """The first node of each stretch; lattices that are missing are built, and later ones go when room is short."""
        found = np.fromiter(map(self.start.get, stretches, repeat(-1)), np.int64, len(stretches))
        missing = np.flatnonzero(found < 0).tolist()
        if not missing:
            return found
        new = list(dict.fromkeys(stretches[i] for i in missing))
        if self.used + sum(map(len, new)) + len(new) > len(self.left):
            # The first stretches met are the commonest, by and large.
            self.start = {x: at for x, at in self.start.items() if at + len(x) < KEPT_NODES}
            self.used = max((at + len(x) + 1 for x, at in self.start.items()), default=0)
            missing, new = range(len(stretches)), [x for x in dict.fromkeys(stretches) if x not in self.start]
            if self.used + sum(map(len, new)) + len(new) > len(self.left) or len(self.left) > NODES:
                new = list(dict.fromkeys(stretches))
                self.left = self.piece = self.share = None  # free before the new ones are made
                self._clear(max(NODES, sum(map(len, new)) + len(new)))
        if new:
            self._build(new)
        found[missing] = [self.start[stretches[i]] for i in missing]
        return found

    def _build(self, stretches: list[str]) -> None:
        lengths = np.fromiter(map(len, stretches), np.int64, len(stretches)) + 1
        signs = np.frombuffer("".join([s + "\n" for s in stretches]).replace(" ", "▁").encode("utf-32-le", "replace"), np.uint32)
        ends, own = np.cumsum(lengths) - 1, slice(self.used, self.used + len(signs))
        self.start.update(zip(stretches, (ends - lengths + 1 + self.used).tolist()))
        left, piece, share = self.left[own], self.piece[own], self.share[own]
        piece[:], share[:] = 0, 0
        left[:] = np.repeat(ends, lengths) - np.arange(len(signs))
        self.used, self.longest = self.used + len(signs), max(self.longest, int(left.max()))
        at, keys = np.arange(len(signs)), np.zeros(len(signs), np.uint64)
        for length, (known, ids, weights) in enumerate(self.vocabulary.beginnings, 1):
            inside = left[at] >= length
            at, keys = at[inside], keys[inside] + signs[at[inside] + length - 1] * _RANDOM[length - 1]
            found = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[found] == keys
            at, keys, found = at[hit], keys[hit], found[hit]
            whole = ids[found] >= 0
            piece[at[whole], length - 1], share[at[whole], length - 1] = ids[found[whole]], weights[found[whole]]
        other = np.flatnonzero((share[:, 0] == 0) & (left > 0))
        share[other, 0] = 1 / (FLATTEN + self.vocabulary.size)
        piece[other, 0] = np.where(signs[other] < 128, self.vocabulary.first_byte + signs[other].astype(np.int64), -signs[other].astype(np.int64))
        behind = np.ones(len(signs) + WIDEST)
        reach = np.lib.stride_tricks.sliding_window_view(behind, WIDEST)
        order = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
        for far, (low, high) in enumerate(zip(bounds, bounds[1:]), 1):
            nodes = order[low:high]
            paths = share.take(nodes, axis=0) * reach[nodes + 1]
            total = np.einsum("ij->i", paths)
            behind[nodes], share[nodes] = total, paths / total[:, None]
            if far % RESCALE == 0:  # only ratios count, and the weights of long stretches would underflow
                behind[nodes[:, None] + np.arange(WIDEST)] /= behind[nodes, None]

    def walk(self, place: np.ndarray, node: np.ndarray, barred: np.ndarray, seed: np.ndarray, turn: int) -> dict[str, np.ndarray]:
        """Draw a path from each node to its stretch's end; ``barred`` has a bit per length not allowed at the first.

        The result has a row per piece, in the order of the places and along the text.
        """
        steps, row, taken_by = [], np.arange(len(place)), np.zeros(len(place), np.int64)
        while len(row):
            share = self.share.take(node, axis=0)
            some = np.flatnonzero(barred)
            share[some] *= (barred[some, None] >> np.arange(WIDEST)) & 1 == 0
            reached = np.cumsum(share, axis=1)
            drawn = (_noise(seed, self.left[node], turn) * reached[:, -1]).astype(np.float32)
            taken = (reached > np.minimum(drawn, np.nextafter(reached[:, -1], np.float32(0)))[:, None]).argmax(axis=1)
            rows = np.arange(len(row))
            own = share[rows, taken]
            share[rows, taken] = 0
            steps.append((row, node, barred | (1 << taken), self.piece[node, taken], own, np.einsum("ij->i", share)))
            taken_by[row] += 1
            node = node + taken + 1
            on = self.left[node] > 0
            row, node, seed, barred = row[on], node[on], seed[on], np.zeros(np.count_nonzero(on), np.int64)
        first = np.cumsum(taken_by) - taken_by
        out = [np.empty(taken_by.sum(), x.dtype) for x in steps[0]]
        for step, columns in enumerate(steps):
            at = first[columns[0]] + step
            for column, values in zip(out, columns):
                column[at] = values
        path = dict(zip(("place", "node", "barred", "piece", "log", "rest"), out))
        path["place"], path["log"], path["rest"] = place[out[0]], np.log(out[4].astype(float)), out[5].astype(float)
        path["key"] = path["place"] * (self.longest + 1) + self.longest - self.left[out[1]]  # grows along the text
        return path


def _largest(values: np.ndarray, begin: np.ndarray, index: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` largest finite values of each run of ``index``; the runs start at ``begin``."""
    values, found = values.copy(), []
    for _ in range(most):
        at = np.flatnonzero((values == np.maximum.reduceat(values, begin)[index]) & np.isfinite(values))
        at = at[np.diff(index[at], prepend=-1) > 0]
        values[at] = -np.inf
        found.append(at)
    return np.concatenate(found)


def sample_texts(texts: list[str | None], seeds: np.ndarray, samples: int, lattices: Lattices) -> pd.DataFrame:
    """(row, sample, ids, log_probability, inclusion) of each text's samples, the first sample first."""
    stretches = [pre_tokens(text) for text in texts]
    start = lattices.nodes([s for row in stretches for s in row])
    sizes = np.array([len(row) for row in stretches], np.int64)
    ends, out = np.cumsum(sizes), [(row, 1, b"", 0.0, 1.0) for row in np.flatnonzero(sizes == 0).tolist()]
    if len(start):
        out += _sample(lattices, start, sizes, ends, seeds, samples)
    return pd.DataFrame(out, columns=["row", "sample", "ids", "log_probability", "inclusion"])


def _sample(lattices: Lattices, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray, seeds: np.ndarray, samples: int) -> list[tuple]:
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place_seed = (_noise(seeds[owner], np.arange(len(starts)) - (ends - sizes)[owner]) * (1 << 52)).astype(np.uint64)
    rows = np.flatnonzero(sizes)
    # The region that each row draws from: at first the whole lattice.
    chosen = pd.DataFrame({
        "row": rows, "bound": -np.log(-np.log(_noise(seeds[rows], 1 << 40))), "before": 0.0, "place": (ends - sizes)[rows],
        "node": starts[(ends - sizes)[rows]], "barred": 0, "key": -1,
    })
    regions, paths, found = [], {row: (np.empty(0, np.int64), np.empty(0, np.int32)) for row in rows.tolist()}, []
    sources = {0: paths}
    chosen["turn"] = 0
    for turn in range(1, samples + 1):
        row, first = chosen["row"].to_numpy(), chosen["place"].to_numpy()
        many = ends[row] - first
        start = np.cumsum(many) - many
        place = np.arange(many.sum()) + np.repeat(first - start, many)
        node, barred = starts[place], np.zeros(len(place), np.int64)
        node[start], barred[start] = chosen["node"], chosen["barred"]
        path = lattices.walk(place, node, barred, place_seed[place], turn)
        begin = np.searchsorted(path["place"], first)
        length = np.diff(np.append(begin, len(path["place"])))
        index = np.repeat(np.arange(len(row)), length)
        total = np.cumsum(path["log"])
        before = total - path["log"] - (total - path["log"])[begin][index] + chosen["before"].to_numpy()[index]
        with np.errstate(divide="ignore"):
            mass = before + np.log(path["rest"])
        bound = chosen["bound"].to_numpy()[index]
        noise = mass - np.log(np.exp(mass - bound) - np.log(_noise(place_seed[path["place"]], lattices.left[path["node"]], turn, 7)))
        # No row draws from more regions than it has samples left, and one more gives the limit.
        others = _largest(np.where(path["rest"] > 0, noise, -np.inf), begin, index, samples - turn + 1)
        regions.append(pd.DataFrame({
            "row": row[index[others]], "bound": noise[others], "before": before[others],
            **{c: path[c][others] for c in ("place", "node", "barred", "key")}, "turn": turn,
        }))
        sources[turn] = {}
        log = (before + path["log"])[begin + length - 1]
        for i, (r, source, key) in enumerate(zip(row.tolist(), chosen["turn"].tolist(), chosen["key"].tolist())):
            keys, ids = sources[source][r]
            shared, own = np.searchsorted(keys, key), slice(begin[i], begin[i] + length[i])
            sources[turn][r] = np.append(keys[:shared], path["key"][own]), np.append(ids[:shared], path["piece"][own])
            found.append((r, turn, sources[turn][r][1], float(log[i])))
        left = pd.concat(regions, ignore_index=True)
        best = left.groupby("row")["bound"].idxmax().to_numpy()
        chosen, regions = left.loc[best], [left.drop(best)]
    limit = dict(zip(chosen["row"].tolist(), chosen["bound"].tolist()))  # the noise of the first path left out
    return [(r, turn, ids, log, float(-np.expm1(-np.exp(log - limit[r]))) if r in limit else 1.0) for r, turn, ids, log in found]


@lru_cache(maxsize=1)
def shared_lattices(model_path: str) -> Lattices:
    """The lattices of this Python worker, which outlives tasks."""
    return Lattices(Vocabulary(model_path))


def _with_bytes(ids: np.ndarray, first_byte: int) -> np.ndarray:
    """Ids with every character outside the vocabulary as its byte pieces."""
    if not len(ids) or ids.min() >= 0:
        return np.asarray(ids, np.int32)
    return np.array([x for i in ids.tolist() for x in ([i] if i >= 0 else [first_byte + b for b in chr(-i).encode("utf-8", "replace")])], np.int32)


def sample_segmentations(
    docs: DataFrame, model_path: str, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Up to ``samples`` different segmentations of each document.

    Returns (id, sample, ids, log_probability, inclusion, text): ``ids`` are piece ids
    as little-endian 32-bit numbers, and ``text`` is what they decode to.
    """

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattices = shared_lattices(model_path)
        vocabulary = lattices.vocabulary
        for batch in batches:
            signs = np.cumsum([len(text or "") for text in batch["text"]])
            for _, part in batch.groupby(signs // SIGNS):
                found = sample_texts(part["text"].tolist(), part["seed"].to_numpy(), samples, lattices)
                ids = [_with_bytes(np.frombuffer(x, np.int32) if isinstance(x, bytes) else x, vocabulary.first_byte) for x in found["ids"]]
                yield found.assign(id=part["id"].to_numpy()[found["row"]], ids=[x.astype("<i4").tobytes() for x in ids], text=[vocabulary.decode(x) for x in ids])[
                    ["id", "sample", "ids", "log_probability", "inclusion", "text"]
                ]

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("seed"))
    found = rows.mapInPandas(sample, f"id {kind}, sample int, ids binary, log_probability double, inclusion double, text string")
    return found.withColumnRenamed("id", id_col)


def sampled_document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document: size, checksums of the pieces and of their text, and scores."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    found = sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(
        "doc_id", "sample", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), "log_probability", "inclusion",
    )
