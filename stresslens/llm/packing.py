"""Pack tokenised documents into training sequences of a fixed length.

Each document is tokenised in full and ends with an end mark. Documents longer than a
sequence are cut into whole sequences and a rest. The pieces are dealt by hash into
groups of about ``GROUP_PIECES``, and every group is packed by itself, so groups run
side by side and none grows with the corpus. Within a group, a sequence starts with
the longest piece left. A subset-sum table over the lengths left, held as a bitset,
gives the multiset of pieces that fills the rest of the sequence most closely
(minimum bin slack). The same multiset is used again for as long as its pieces last.

Edge cases: a null or empty text is its end mark alone; repeated rows are packed one
by one, as documents of their own; an empty table gives an empty result. Only the id
and text columns are read, so further columns never clash.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from stresslens.session import checkpoint

CAPACITY = 2048
END_ID = 1
GROUP_PIECES = 10_000
KNOWN_WORDS, KEPT_WORDS = 600_000, 200_000  # words that a tokenizer holds, and that it keeps when it is full


class WordTokenizer:
    """Token ids of whole texts, as packed 32-bit numbers, from a tokenizer that drops white space.

    No token spans white space, so a text's ids are those of its words in a row.
    Words met before are looked up. New ones are encoded together: those of lower-case
    Latin letters, which no normalising changes, by the model alone, whose last token of
    a word shows the word's end; the others with a mark between them. Texts that may
    hold a special token are encoded as they are.
    """

    MARK = "\x01"
    # Letters a-z and the UTF-8 bytes of those from a-grave to y-diaeresis, then plain punctuation.
    LETTERS = re.compile(rb"((?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf])+)([.,!?;:]*)").fullmatch

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer, self.model = Tokenizer.from_str(text), Tokenizer.from_str(text)
        self.model.normalizer, self.model.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.mark = self._ids(self.MARK)[0]
        self.known: dict[bytes, bytes] = {b"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        split = list(map(self.LETTERS, words))
        self._learn_marked([w for w, found in zip(words, split) if not found])
        self._learn_marked(list({found[2] for found in split if found}.difference(self.known)))
        plain = [found for found in split if found]
        for first in range(0, len(plain), 200):
            part = plain[first : first + 200]
            # The model reads bytes as Latin-1 signs, but for two that have signs of their own.
            text = b" ".join([found[1] for found in part]).decode("latin-1").replace("\xa0", "\u0142").replace("\xad", "\u0143")
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            packed, start = ids.tobytes(), 0
            for found, end in zip(part, (4 * np.flatnonzero(self.last[ids]) + 4).tolist(), strict=True):
                self.known[found[0]] = packed[start:end] + self.known[found[2]]
                start = end

    def _learn_marked(self, words: list[bytes]) -> None:
        if words:
            ids = self._ids(f" {self.MARK} ".join([w.decode() for w in words]))
            packed, start = ids.tobytes(), 0
            for word, end in zip(words, [*np.flatnonzero(ids == self.mark).tolist(), len(ids)], strict=True):
                self.known[word] = packed[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            # The first ones met are the commonest, by and large.
            self.known = dict(islice(self.known.items(), KEPT_WORDS))
        lower = [(t or "").encode("utf-8", "replace").lower() for t in texts]
        plain = [self.MARK.encode() not in t and not any(s in t for s in self.special) for t in lower]
        words = [t.split() if ok else [] for t, ok in zip(lower, plain)]
        if new := list(set().union(*words).difference(self.known)):
            self._learn(new)
        known = self.known.__getitem__
        return [b"".join(map(known, w)) if ok else self._ids(t or "").tobytes() for t, w, ok in zip(texts, words, plain)]


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which outlives tasks, with the words it knows."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids in pieces of at most ``capacity``.

    Returns (id, start, length, doc_tokens, ids), ``ids`` holding little-endian
    unsigned 32-bit numbers. ``tokenizer`` is the path of a tokenizer file that
    every executor can read.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, size, end = shared_tokenizer(tokenizer), 4 * capacity, END_ID.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, rows = batch.iloc[first : first + 500], []
                for doc, ids in zip(part["id"], words.encode(part["text"].tolist())):
                    ids += end
                    rows += [(doc, at // 4, len(ids[at : at + size]) // 4, len(ids) // 4, ids[at : at + size]) for at in range(0, len(ids), size)]
                yield pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(pieces, "id long, start long, length long, doc_tokens long, ids binary").withColumnRenamed("id", id_col)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``room`` without passing it; longer pieces go first."""
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << take * length) & ((2 << room) - 1)
            left, take = left - take, 2 * take
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:  # the total needs this step
            used[length] += take
            total -= take * length
    return dict(used)


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, counted from 0, and its offset there."""
    order = np.argsort(lengths, kind="stable")
    values, starts, totals = np.unique(lengths[order], return_index=True, return_counts=True)
    counts, position = dict(zip(values.tolist(), totals.tolist())), dict(zip(values.tolist(), starts.tolist()))
    sequence, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while counts:
        longest = max(counts)
        others = {n: c - (n == longest) for n, c in counts.items() if c > (n == longest)}
        used = closest_fill(others, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        repeats, filled = min(counts[n] // k for n, k in used.items()), 0
        for n, k in sorted(used.items(), reverse=True):
            rows = order[position[n] : position[n] + repeats * k].reshape(repeats, k)
            sequence[rows] = number + np.arange(repeats)[:, None]
            offset[rows] = filled + n * np.arange(k)
            filled, position[n], counts[n] = filled + n * k, position[n] + repeats * k, counts[n] - repeats * k
            if not counts[n]:
                del counts[n]
        number += repeats
    return sequence, offset


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``."""
    pieces = checkpoint(pieces)
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    columns = pieces.columns

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(columns[:2], kind="stable")
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        # A group has at most one sequence per piece, so its numbers fit below the next group's.
        return group[columns].assign(sequence_id=(group["group"].to_numpy().astype("int64") << 32) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(*columns[:2]), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer)
    return assign_sequences(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), tokenizer)
