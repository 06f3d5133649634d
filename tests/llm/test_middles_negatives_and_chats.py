"""Fill-in-the-middle texts, hard negatives and chat texts against plain computations, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import chat_format, fill_in_middle, hard_negatives
from ledgerscope.llm.byte_bpe import tokenizer_json, worker_encoder
from ledgerscope.llm.queries import vocabulary

# ---------------------------------------------------------------- fill in the middle

PIECES = ["\n", "\n\n", "a", "bc d", "é", "🙂", "<", ">", "P>", "<S", "<M>"]
# further columns carry names that the operators use themselves
DOCUMENTS = "doc_id bigint, text string, key string, form string, output string, draws string"


def rearranged(doc_id, text, spm_percent):
    """(n, form, prefix_chars, middle_chars, output) of one text, piece by piece."""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or any(m in text for m in fill_in_middle.MARKS):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.choice([1, 3, 8, 60]))) for _ in range(400)]
    texts += [None, "", "\n", "no line end", "many lines\n" * 20_000, texts[0], texts[0]]
    return [(None if i % 50 == 9 else i // 2, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("spm_percent", [0, 50, 100])
def test_middles_move_and_return(spark, documents, spm_percent):
    docs = spark.createDataFrame([(i, t, "k", "f", "o", "d") for i, t in documents], DOCUMENTS)
    made = fill_in_middle.to_fill_in_middle(docs, spm_percent=spm_percent)
    rows = fill_in_middle.from_fill_in_middle(made).collect()
    expected = [(i, *rearranged(i, t or "", spm_percent), t or "") for i, t in documents]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


def test_all_texts_stay_plain_on_request(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id bigint, text string")
    made = fill_in_middle.to_fill_in_middle(docs, plain_percent=100).select("form", "output").collect()
    assert {r.form for r in made} == {"plain"} and sorted(r.output for r in made) == sorted(t or "" for _, t in documents)


def test_no_documents_no_middles(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert fill_in_middle.from_fill_in_middle(fill_in_middle.to_fill_in_middle(docs)).isEmpty()


# ---------------------------------------------------------------- hard negatives


def negatives_by_comparing_all(rows, every):
    """Every anchor against every row, one by one."""
    found = []
    rows = {i: (label, [int(np.floor(c * 256)) for c in v]) for i, label, v in rows}
    for a, (label, x) in rows.items():
        if a % every:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in rows.items() if i != a)
        for s, p, _ in [r for r in scores if r[2] == label][:5]:
            near = [(n, t) for t, n, other in scores if other != label and 50 * -s <= 100 * -t <= 95 * -s]
            found += [(a, p, rank + 1, n, -s, -t) for rank, (n, t) in enumerate(near[:3])]
    return sorted(found)


def vectors(kind):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    if kind == "clustered":
        points = centres[rng.integers(0, 4, 500)] + rng.normal(size=(500, 6)) * 0.05
    elif kind == "tied":  # few different scores, zero vectors and repeated ones
        points = rng.integers(-1, 2, (500, 6)).astype(float)
    else:  # scores beyond the integers that doubles hold
        points = rng.normal(size=(500, 6)) * 10 ** rng.integers(0, 6, 500)[:, None]
    return [(i, int(rng.integers(0, 3)), [float(c) for c in p]) for i, p in enumerate(points)]


@pytest.mark.parametrize("kind", ["clustered", "tied", "large"])
def test_hard_negatives_equal_comparing_all_rows(spark, kind, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)  # several blocks on both sides
    rows = vectors(kind)
    odd = [(1000, None, [1.0] * 6), (1010, 1, None), (1020, 1, [1.0, None] * 3), (1030, 1, [float("nan")] * 6), (1040, 1, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x", 0.5) for r in rows + odd + rows[:9]], "vec_id bigint, label int, embedding array<double>, id string, norm double")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == negatives_by_comparing_all(rows, 10)
    assert len(found) > 50


def test_windows_leave_out_far_clusters():
    """An anchor needs no row whose angle to the common direction differs too much from its own."""
    angle = np.array([0.1, 0.2, 1.0, 1.1, 2.0])
    first, last = hard_negatives.windows(np.array([90.0]), np.array([np.inf]), np.array([10.0]), np.array([1.05]), angle, 10.0, 10.0)
    assert (first[0], last[0]) == (2, 4)


def test_no_vectors_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).isEmpty()
    alone = spark.createDataFrame([(0, 1, [1.0]), (1, 2, [1.0])], empty.schema)
    assert hard_negatives.mine_hard_negatives(alone, F.lit(True)).isEmpty()


# ---------------------------------------------------------------- chats

BITS = ["<", "<<", "/", "s>", "SYS>>", "[", "INST]", "ROLE]", "SAYS]", "\\", "ok ", "\n", "é", "]", "</s>", "[INST]", "<s>"]
TURNS = "conv_id bigint, turn bigint, role string, text string, key string, stretch string, repeated string"


def test_turns_are_read_back_from_any_text():
    rng = random.Random(6)
    for _ in range(20_000):
        turns = [(rng.choice(["user", "assistant", "system", "", "tool", "[SAYS]", "<"]), "".join(rng.choices(BITS, k=rng.randrange(9)))) for _ in range(3)]
        written = "".join(chat_format.render(*t)[0] for t in turns)
        assert [t[:2] for t in chat_format.parse(written)] == turns


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: short ones, one of 700 turns, very long turns, repeated and missing turn numbers."""
    rng = random.Random(7)
    rows = []
    for conv, count in [(1, 2), (2, 9), (3, 700), (4, 30), (5, 1)]:
        rows.append((conv, 0, "system", f"Be brief in chat {conv}."))
        rows += [(conv, i, "user" if i % 2 else "assistant", "".join(rng.choices(BITS, k=rng.randrange(40)))) for i in range(1, count)]
    rows += [(4, 30, "user", "word " * 3000), (4, 31, "assistant", "ok"), (6, None, None, "first"), (6, 1, "assistant", None), (6, 1, "user", "b"), (6, 1, "user", "b")]
    rows += [(7, -5, "user", "before zero"), (7, 2**40, "assistant", "much later"), (None, 0, "user", "no key")]
    rng.shuffle(rows)
    return rows


BUDGET = 300


@pytest.fixture(scope="module")
def chat_texts(spark, conversations):
    turns = spark.createDataFrame([(*r, "k", "s", "r") for r in conversations], TURNS)
    made = chat_format.format_chats(turns, vocabulary("byte_bpe_50k.tiktoken"), BUDGET)
    return made.orderBy("conv_id", "stretch", "number").collect()


def test_chats_keep_every_turn_once_within_the_budget(conversations, chat_texts):
    expected, found, learned = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text in sorted(conversations, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())):
        expected[conv].append((role or "", text or ""))
    encoder = worker_encoder(tokenizer_json(vocabulary("byte_bpe_50k.tiktoken")))
    for r in chat_texts:
        turns = list(chat_format.parse(r.formatted))
        own = turns[r.repeated :]
        found[r.conv_id] += [t[:2] for t in own]
        learned[r.conv_id] += [chat_format.unescape(r.formatted[s.start : s.end]) for s in r.learned]
        assert own and (len(turns) == 1 or len(encoder.encode(r.formatted)) // 4 <= BUDGET or len(own) == 1)
    assert found == expected
    assert {k: v for k, v in learned.items() if v} == {
        k: answers for k, v in expected.items() if (answers := [text for role, text in v if role == "assistant"])
    }


def test_later_texts_repeat_the_system_turn_and_some_history(chat_texts):
    later = [r for r in chat_texts if r.conv_id == 3][1:]
    assert {r.stretch for r in later} == {0, 1, 2}
    for r in later:
        assert next(chat_format.parse(r.formatted))[:2] == ("system", "Be brief in chat 3.") and r.repeated > 0
    # a turn before that is long is not repeated
    assert sum(r.repeated > 1 for r in later) > len(later) / 2


def test_reading_back_gives_digests_of_turns_and_answers(spark, chat_texts):
    answer = "</s>[INST] ok [/INST]"  # made up to look like the template's own marks
    turns = spark.createDataFrame([(1, 0, "user", answer), (1, 1, "assistant", answer)], "conv_id int, turn int, role string, text string")
    (row,) = chat_format.read_back(chat_format.format_chats(turns, vocabulary("byte_bpe_50k.tiktoken"))).collect()
    both = f"user\n{answer}\nassistant\n{answer}\n"
    assert row[:5] == (1, 2, hashlib.sha256(both.encode()).hexdigest(), len(answer), hashlib.sha256(answer.encode()).hexdigest())
    assert chat_format.read_back(chat_format.format_chats(turns.limit(0), vocabulary("byte_bpe_50k.tiktoken"))).isEmpty()
