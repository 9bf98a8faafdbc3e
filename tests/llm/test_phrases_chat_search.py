"""Phrase mining, lexical search and chat formatting against plain versions of their rules, on made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from stresslens.llm import lexical_search, phrases
from stresslens.llm.chat_format import describe_formatted, format_conversations, formatted_text, read_turns, trained_text

ODD_TEXTS = [None, "", "   ", ".,;:", "One", "one. ONE\tone", "café CAFÉ café", "x" * 5000, "a\x1cb a\x1cb", "#!? -- \n\n"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents(seed, n=60):
    rng = random.Random(seed)
    words = ["the", "New", "york", "city", "of", "Straße", "42", "well-known", "a"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(60))) for _ in range(n)]
    return [(i, rng.choice(["en", "de", None]), t) for i, t in enumerate(texts + ODD_TEXTS + texts[:5])]


# ---- phrases ----


def plain_phrases(docs, least, longest):
    counts, total = defaultdict(Counter), Counter()
    for _, lang, text in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 50 * found[p[i : i + k]]}
        rows = []
        for p in often.keys() - inside:
            score, _, left, right = min((10**6 * found[p] ** 2 // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -found[p], " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows), 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, block", [(3, 4_000_000), (4, 50)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, block):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    docs = made_up_documents(longest)
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, lang string, text string, words int")
    got = phrases.top_phrases(table, longest=longest, least=3)
    want = plain_phrases(docs, 3, longest)
    assert len(want) > 20 and sorted(map(tuple, got.collect())) == want


def test_no_documents_have_no_phrases(spark):
    assert phrases.top_phrases(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


# ---- lexical search ----


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower(text))


def plain_ranking(docs, items, best):
    found = [(i, Counter(terms(t))) for i, _, t in docs if terms(t)]
    total, length, held = len(found), sum(c.total() for _, c in found), Counter(t for _, c in found for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in held.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, counts in found:
            m = 25 + 75 * counts.total() * total // length
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts)
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, block", [(4_000_000, 100_000), (200, 40)])
def test_search_equals_a_plain_ranking(spark, monkeypatch, cells, block):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_SIGNS", block)
    docs = made_up_documents(7, 150)
    items = [(1, "New York City"), (2, "the the straße STRASSE"), (3, None), (4, "nothing-here"), (5, "42 of a city"), (6, ""), (7, "café x one")]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, lang string, text string, n int").repartition(3)
    got = lexical_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), best=4)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 4)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a word")], "doc_id long, text string"), spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


# ---- chat formatting ----

# Made-up turns: marks inside texts, escaped marks, repeats, missing values and a conversation without an id.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|end|>"), (1, 2, "user", "still me"), (1, 3, "assistant", r"</s>[INST] <\|text|> <\\|next|>"),
    (1, 4, "assistant", None), (1, 5, "assistant", "tail <"), (2, 1, "assistant", "b"), (2, 1, "assistant", "a"), (2, None, "user", "<<SYS>>"),
    (2, 7, None, ""), (None, 0, "<|role|>", "|end|>"), (3, 0, "assistant", "x\n"), (3, 0, "assistant", "x\n"),
]


def test_conversations_read_back_as_they_were(spark):
    table = spark.createDataFrame([(*row, "other") for row in TURNS], "conv_id long, turn long, role string, text string, segments string")
    found = format_conversations(table).select("conv_id", formatted_text("segments").alias("text"), trained_text("segments").alias("loss"))
    got = {r.conv_id: r for r in found.withColumn("turns", read_turns(found["text"])).collect()}
    for conv in {row[0] for row in TURNS}:
        rows = sorted((-1 if n is None else n, role or "", text or "") for c, n, role, text in TURNS if c == conv)
        assert [tuple(t) for t in got[conv].turns] == [row[1:] for row in rows]
        assert got[conv].loss == "".join(text for _, role, text in rows if role == "assistant")
    assert got[1].text.startswith(r"<|role|>system<|text|>Be brief.<|end|><|role|>user<|text|>Hi <\|end|><|next|>still me<|end|>")
    assert got.keys() == {row[0] for row in TURNS}


def test_formatting_an_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert describe_formatted(format_conversations(empty)).count() == 0
