"""Phrases whose words stand together more often than chance, mined with joins and groups.

The occurrences of all words are kept as a relation, sorted by their place in the texts.
Phrases grow by one word at a time, as in set-oriented mining:

1. *Join.* Two frequent phrases of k words at adjacent places of a piece, the second one
   word further on, make an occurrence of k + 1 words. Both sides are sorted by place, so
   the join is one pass. No piece of text is split, so the join never leaves its block.
2. *Group.* Each block counts its phrases, and the counts are summed over all blocks.
3. *Semi-join.* Blocks get back only the phrases that are frequent everywhere, and go on
   with these. A phrase can't be frequent unless its parts are.

Only distinct phrases of a block are shuffled, never occurrences, so a phrase that fills
the corpus costs one row per block. Words are compared as text and phrases by the numbers
of their words, so counts are exact.

Every way to cut a phrase in two gives the score ``SCALE * a * a / (l * r)``, where a, l
and r count the phrase and its two parts; the lowest one counts. A phrase that mostly
occurs inside a longer one is dropped for it.

Edge cases: A-Z are lower-cased; a null text is empty; a null language is ``und``; texts of
any length are read in parts; repeated rows count each time; an empty table gives an empty
result. Only the text and language columns are read, so further columns never clash.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.llm.words import byte_table, words_in_parts
from stresslens.session import checkpoint_dir

LONGEST = 3  # words of a phrase
LEAST = 10  # occurrences of a phrase
SCALE = 1_000_000
INSIDE = 50  # percent of a phrase's occurrences that lie inside one longer phrase when it is dropped
BLOCK_WORDS = 4_000_000
BREAK = b"\xff"  # between pieces; never part of UTF-8
BYTES = byte_table(b".,;:!?\n\x0b\x0c\r", BREAK)


class _Codes(dict):
    """Numbers words in the order of their first use."""

    def __init__(self, following):
        super().__init__({BREAK: 0})
        self.following = following

    def __missing__(self, word: bytes) -> int:
        self[word] = code = self.following()
        return code


def _block(number: int, languages: dict[str, _Codes], parts: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """A block's rows: one a distinct word, and one with the code of every place."""
    codes = np.concatenate(parts)
    counts = np.bincount(codes)
    for lang, known in languages.items():
        code = np.fromiter(known.values(), np.int64, len(known))[1:]
        words = [w.decode("utf-8", "replace") for w in list(known)[1:]]
        if words:
            yield pd.DataFrame({"block": number, "local": code, "lang": lang, "word": words, "n": counts[code], "codes": None})
    yield pd.DataFrame({"block": [number], "local": [0], "lang": [None], "word": [None], "n": [0], "codes": [codes.tobytes()]})


def word_occurrences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The relation of all word occurrences in blocks: (block, local, lang, word, n, codes).

    ``codes`` holds the word at every place as a 32-bit number, with 0 between pieces. The
    other rows say which word of which language a number (``local``) stands for.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 10  # a task writes far fewer blocks than 1024
        following, languages, parts, size = count(1).__next__, {}, [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in languages:
                    languages[lang] = _Codes(following)
                code = languages[lang].__getitem__
                for words in words_in_parts((text or "").encode("utf-8", "replace").translate(BYTES), BREAK):
                    parts.append(np.fromiter(map(code, words), np.int32, len(words)))
                    size += len(words)
                parts.append(np.zeros(1, np.int32))
                if size >= BLOCK_WORDS:
                    yield from _block(number, languages, parts)
                    number, following, languages, parts, size = number + 1, count(1).__next__, {}, [], 0
        if parts:
            yield from _block(number, languages, parts)

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return texts.mapInPandas(read, "block long, local long, lang string, word string, n long, codes binary")


def _frequent(groups: DataFrame, key: list[str], least: int) -> DataFrame:
    """The groups of every block that are frequent over all blocks, with their ``total``."""
    return groups.withColumn("total", F.sum("n").over(Window.partitionBy(*key))).where(F.col("total") >= least)


def _look_up(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(keys), -1, np.int64)
    found = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[found] == keys, found, -1)


class BlockNames:
    """A block's frequent phrases. Those of each length are numbered in the order of their keys.

    A word's key is its code in the block; a longer phrase's key is made of the numbers of
    its two parts of one word less. ``frequent`` gives the phrases by the numbers that their
    words have in the whole corpus, ``w1`` and so on.
    """

    def __init__(self, frequent: pd.DataFrame):
        words = frequent[frequent["length"] == 1].sort_values("local")
        self.keys, self.words = [words["local"].to_numpy(np.int64)], [words[["w1"]].to_numpy(np.int64)]
        order = np.argsort(self.words[0][:, 0])
        for length in range(2, frequent["length"].max() + 1 if len(frequent) else 2):
            rows = frequent.loc[frequent["length"] == length, [f"w{k}" for k in range(1, length + 1)]].to_numpy(np.int64)
            names = [order[np.searchsorted(self.words[0][order, 0], column)] for column in rows.T]
            for known in [*self.keys[1:], None]:
                names = [left << 32 | right for left, right in zip(names, names[1:])]
                names = names if known is None else [_look_up(known, key) for key in names]
            by_key = np.argsort(names[0])
            self.keys.append(names[0][by_key])
            self.words.append(rows[by_key])


def extend_phrases(codes: np.ndarray, frequent: pd.DataFrame, length: int) -> pd.DataFrame:
    """Count a block's phrases of ``length`` words whose two parts of one word less are frequent."""
    block, names = BlockNames(frequent), codes.astype(np.int64)
    for known in block.keys:
        names = _look_up(known, names)
        # An occurrence joins the one that starts a place further on.
        names = np.where((names[:-1] >= 0) & (names[1:] >= 0), names[:-1] << 32 | names[1:], -1)
    if len(block.keys) < length - 1:
        names = names[:0]
    found, n = np.unique(names[names >= 0], return_counts=True)
    shorter = block.words[-1]
    words = np.column_stack([shorter[found >> 32], shorter[found & 0xFFFF_FFFF, -1]]) if len(found) else np.empty((0, length), np.int64)
    return pd.DataFrame(words, columns=[f"w{k}" for k in range(1, length + 1)]).assign(n=n)


def _extension(length: int):
    def extend(block: pd.DataFrame, frequent: pd.DataFrame) -> pd.DataFrame:
        return extend_phrases(np.frombuffer(block["codes"].iloc[0], np.int32), frequent, length).assign(block=block["block"].iloc[0])

    return extend


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent words (number, lang, word), frequent phrases (words, a), and languages (lang, n).

    ``words`` are the numbers of a phrase's words, and ``a`` its occurrences. Single words are phrases too.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/phrases-{uuid.uuid4().hex}"

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    occurrences = written(word_occurrences(docs, text_col, lang_col), "occurrences")
    texts, words = occurrences.where("codes IS NOT NULL").select("block", "codes"), occurrences.where("codes IS NULL")
    number = F.min(F.col("block") * (1 << 24) + F.col("local")).over(Window.partitionBy("lang", "word"))
    found = _frequent(words.select("block", "local", "lang", "word", "n").withColumn("w1", number), ["lang", "word"], least)
    found = written(found.drop("n"), "length=1")
    numbered = found.where(F.col("w1") == F.col("block") * (1 << 24) + F.col("local")).select(F.col("w1").alias("number"), "lang", "word")
    known = found.select("block", F.lit(1).alias("length"), "local", "w1", "total")
    phrases = found.select(F.array("w1").alias("words"), F.col("total").alias("a")).distinct()
    for length in range(2, longest + 1):
        key = [f"w{k}" for k in range(1, length + 1)]

        schema = f"block long, {', '.join(f'{w} long' for w in key)}, n long"
        groups = texts.groupBy("block").cogroup(known.drop("total").groupBy("block")).applyInPandas(_extension(length), schema)
        if length < longest:
            found = written(_frequent(groups, key, least).drop("n"), f"length={length}")
            # Missing words are 0, not null, which pandas would turn into inexact numbers.
            known = known.withColumn(key[-1], F.lit(0).cast("long")).unionByName(found.withColumns({"length": F.lit(length), "local": F.lit(0).cast("long")}))
            totals = found.select(*key, "total").distinct()
        else:
            totals = written(groups.groupBy(*key).agg(F.sum("n").alias("total")).where(F.col("total") >= least), f"length={length}")
        phrases = phrases.unionByName(totals.select(F.array(*key).alias("words"), F.col("total").alias("a")))
    return numbered, written(phrases, "phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """(words, a, l, r, score) of every phrase of two words or more that no longer phrase replaces."""
    longer = phrases.where(F.size("words") > 1)
    cuts = longer.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", 1, F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    cuts = cuts.join(phrases.select(F.col("words").alias("first"), F.col("a").alias("l")), "first")
    cuts = cuts.join(phrases.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest")
    whole = "CAST({} AS DECIMAL(19, 0))"
    score = F.expr(f"({SCALE} * {whole.format('a')} * a) DIV ({whole.format('l')} * r)")
    lowest = cuts.groupBy("words").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    size = F.size("words")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    inside = longer.where(size > 2).select(F.explode(parts).alias("words"), "a").groupBy("words").agg(F.max("a").alias("inside"))
    kept = lowest.join(inside, "words", "left").where(F.coalesce(100 * F.col("inside") < INSIDE * F.col("a"), F.lit(True)))
    return kept.select("words", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, most: int = 2000, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Each language's ``most`` phrases of highest score: (lang, rank, phrase, a, l, r, n, score)."""
    words, phrases, languages = frequent_phrases(docs, longest, least)
    scored = score_phrases(phrases)
    spelt = scored.select("*", F.posexplode("words").alias("at", "number")).join(words, "number")
    spelt = spelt.groupBy("words").agg(
        *[F.first(c).alias(c) for c in ("lang", "a", "l", "r", "score")],
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(languages, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two and three words in each language of the documents."""
    return top_phrases(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
