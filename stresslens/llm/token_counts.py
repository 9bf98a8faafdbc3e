"""Token counts of whole texts, without building their token ids.

Pieces of the vocabulary never run over the start of a run of spaces or over a line
break, so a text's count is the sum over its pre-tokens, the stretches between such
places. Every distinct pre-token of the corpus is encoded once. Documents hold their
pre-tokens' frequencies, and a join with the counts gives their sums. The commonest
pre-tokens make up most of any text; a table of these, of bounded size, goes to every
task, so only frequencies of the rarer ones are shuffled and no join key is hot.

Edge cases: a null text counts as empty, with no tokens; repeated rows, and rows that
share an id, are counted one by one; an empty table gives an empty result. Only the id
and text columns are read, so further columns never clash.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.session import checkpoint

PRE_TOKEN = re.compile(r" +[^ \n]*|\n[^ \n]*")
COMMON, COMMON_LENGTH = 400_000, 40  # most entries of the shared table, and the longest pre-token in it
HELD = 300_000  # distinct pre-tokens that a task holds before it passes their counts on


def pre_tokens(text: str | None) -> list[str]:
    """Stretches of text that are encoded on their own; the first gets the space that the encoder puts first."""
    return PRE_TOKEN.findall(" " + text.replace("▁", " ")) if text else []


def piece_counts(model: sentencepiece.SentencePieceProcessor, tokens: list[str]) -> list[int]:
    """Pieces of each pre-token; the encoder adds a first space of its own, which takes the place of the token's."""
    encoded = model.encode([t[1:] if t[0] == " " else t for t in tokens], num_threads=1)
    return [1 if t == " " else len(ids) - (t[0] != " ") for t, ids in zip(tokens, encoded)]


def _vocabulary(docs: DataFrame, model_path: str) -> DataFrame:
    """(token, n, pieces): every distinct pre-token with its frequency and its number of pieces."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(pre_tokens(text))
                if len(total) > HELD:
                    yield pd.DataFrame({"token": list(total), "n": list(total.values())})
                    total.clear()
        yield pd.DataFrame({"token": list(total), "n": list(total.values())}).astype({"token": "str", "n": "int64"})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        for batch in batches:
            yield batch.assign(pieces=piece_counts(model, batch["token"].tolist()))

    counted = docs.select("text").mapInPandas(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return checkpoint(counted.mapInPandas(encode, "token string, n long, pieces long"))


def _common(vocabulary: DataFrame) -> dict[str, int]:
    """The pieces of the commonest pre-tokens, ``COMMON`` at most; only these reach the driver."""
    level = F.floor(F.log2("n") * 8)  # steps of 9 percent, of which there are a few hundred at most
    short = vocabulary.where(F.length("token") <= COMMON_LENGTH).withColumn("level", level)
    least, total = None, 0
    for row in short.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON:
            break
        least = row["level"]
    if least is None:
        return {}
    found = short.where(F.col("level") >= least).select("token", "pieces").toPandas()
    return dict(zip(found["token"], found["pieces"].tolist()))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) per document; ``model_path`` is a model file that every executor can read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = _vocabulary(rows, model_path)
    shared = docs.sparkSession.sparkContext.broadcast(_common(vocabulary))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, rows, ids, tokens, counts, sizes = batch.iloc[first : first + 500], [], [], [], [], []
                for row, id, text in zip(part["row"].tolist(), part["id"].tolist(), part["text"]):
                    found = pre_tokens(text)
                    rare = Counter(t for t in found if t not in known)
                    # The sum over common ones stands under a key that no pre-token has and no other row shares.
                    tokens += [f"={row}", *rare]
                    counts += [sum([known[t] for t in found if t in known]), *rare.values()]
                    sizes += [len((text or "").encode("utf-8", "replace")), *[0] * len(rare)]
                    rows += [row] * (1 + len(rare))
                    ids += [id, *[None] * len(rare)]
                yield pd.DataFrame({"row": rows, "id": pd.Series(ids, dtype=object), "token": tokens, "n": counts, "n_bytes": sizes})

    kind = rows.schema["id"].dataType.simpleString()
    held = rows.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "text")
    held = held.mapInPandas(frequencies, f"row long, id {kind}, token string, n long, n_bytes long")
    counted = held.join(vocabulary.select("token", "pieces"), "token", "left").groupBy("row")
    sums = counted.agg(
        F.max("id").alias("id"), F.sum("n_bytes").alias("n_bytes"), F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens")
    )
    return sums.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 4096 tokens."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
