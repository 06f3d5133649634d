"""Every corpus operator against a plain computation, on small made-up tables with irregular rows."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerscope.llm import (
    byte_bpe,
    decontamination,
    language,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    secrets,
    sharding,
    token_counts,
)
from ledgerscope.llm.queries import vocabulary

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# columns that carry names the operators use themselves
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, node string, kept string, bands string"


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, None if i % 5 == 0 else "hot", None, "k", "n", "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    edited = [base.split(), base.split(), base.split()]
    for k, words in enumerate(edited):
        words[10 * k + 3] = "changed"
    odd = [None, "", " \n\t ", "one", "one", "four words are here", "x" * 30_000, "é ñ 日本 😀 İ́", "a  b \n\n c  ", "<|endoftext|> it's"]
    return [base, *map(" ".join, edited), base.upper(), *odd, prose(2, 3000), prose(3, 80) + " " + base + " " + prose(4, 60), base, base]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_byte_bpe_equals_the_rank_encoder_and_decodes(docs, texts):
    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs, path, offsets=True), path))
    at_once = by_id(byte_bpe.encode(docs, path, decoded=True))
    for i, text in enumerate(texts):
        text = text or ""
        assert found[i].ids == plain.encode_ordinary(text)
        assert bytes(found[i].decoded) == text.encode() and found[i].decoded_text == text
        assert (at_once[i].ids, bytes(at_once[i].decoded)) == (found[i].ids, text.encode())
        _, starts = plain.decode_with_offsets(found[i].ids)
        assert [text[s:e] != "" for s, e in zip(found[i].starts, found[i].ends)] == [True] * len(starts)


def test_part_of_a_character_decodes_to_its_bytes(spark):
    path = vocabulary("byte_bpe_50k.tiktoken")
    ids = byte_bpe.encode(table(spark, ["😀"]), path).first().ids
    parts = spark.createDataFrame([([i],) for i in ids] + [(None,)], "ids array<int>")
    rows = byte_bpe.decode(parts, path).collect()
    assert b"".join(bytes(r.decoded) for r in rows if r.ids) == "😀".encode()
    assert rows[0].decoded_text == "�" and rows[-1].decoded is None


def test_token_counts_equal_the_library(docs, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = by_id(token_counts.count_tokens(docs, path))
    for i, text in enumerate(texts):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens) == (len((text or "").encode()), want)


def test_repeated_passages_equal_a_scan(spark, docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = [True] * 100
            seen.add(raw[p : p + 100])
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    found = by_id(repeated_passages.remove_repeated_passages(docs))
    assert {i: bytes(r.kept) for i, r in found.items()} == want
    assert all(r.n_bytes - len(r.kept) == sum(r.removed[1::2]) - sum(r.removed[::2]) for r in found.values())
    assert repeated_passages.remove_repeated_passages(table(spark, [])).count() == 0


def test_links_between_edited_copies_are_all_found(spark):
    """A large group whose members are mostly too different from each other, and from the first one."""
    rng, base = random.Random(11), prose(9, 120).split()
    copies = []
    for _ in range(250):
        words = list(rng.choice(copies[-3:])) if copies and rng.random() < 0.3 else list(base)
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        copies.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in copies]
    expected = list(range(len(sets)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert 20 < len(set(expected)) < 230
    found = near_duplicates.near_duplicates(table(spark, map(" ".join, copies)))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(expected))


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").translate(lower))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_links_that_miss_the_first_comparison(spark):
    """A chain of edits: neighbours are similar, the ends are not."""
    words = prose(7, 100).split()
    chain = []
    for step in range(12):
        words[8 * step] = f"step{step}"
        chain.append(" ".join(words))
    random.Random(1).shuffle(chain)
    assert {r.component_id for r in near_duplicates.near_duplicates(table(spark, chain)).collect()} == {0}


def test_leaks_word_for_word_and_edited(spark):
    item = prose(20, 40)
    edited = [w if k % 8 else "other" for k, w in enumerate(item.split())]
    rows = [prose(21, 200), f"{prose(22, 50)} {item.upper()}!! {prose(23, 50)}", f"{prose(24, 9)} {' '.join(edited)}", None, "", item, item]
    benchmark = spark.createDataFrame([(5, item, 1), (6, None, 1), (7, "two words", 1)], "item_id bigint, text string, key int")
    found = decontamination.find_leaks(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 5), (2, 5), (5, 5), (6, 5)}
    assert {r.doc_id for r in found if r.score == 1.0} == {1, 5, 6}
    assert decontamination.find_leaks(table(spark, rows), benchmark.limit(0)).count() == 0


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    """The runs of words that an edited copy keeps are those that most other copies hold too."""
    items = [prose(400 + i, 18) for i in range(8)]
    edited = [" ".join("other" if k % 4 == i % 4 else w for k, w in enumerate(item.split())) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.find_leaks(table(spark, [*items, *edited]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 8) for i in range(16)}


def test_secrets_and_the_ledger(spark):
    # credentials made up for this test
    key, hexes = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    rows = [f"é token: secret: {hexes} {key}", f"é token: secret: {hexes} {key}", "password = short", None, "", f"api_key='{'Zz9' * 6}' {hexes},{hexes}"]
    docs = table(spark, rows)
    ledger = secrets.scan(docs).cache()
    assert ledger.count() == len({r or "" for r in rows})
    found = {r.doc_id: [(f.name, rows[r.doc_id][f.start : f.end]) for f in r.findings] for r in secrets.find_secrets(docs, ledger).collect()}
    assert found[0] == found[1] == [("hex", hexes), ("access", key)]
    assert found[2] == found[3] == found[4] == []
    assert found[5] == [("assign", f"api_key='{'Zz9' * 6}"), ("hex", hexes), ("hex", hexes)]
    assert secrets.scan(docs, ledger).count() == 0
    newer = (*secrets.RULES[:-1], secrets.Rule("service_token", "short", version=2))
    again = secrets.scan(docs, ledger, newer).where(F.size("findings") > 0).collect()
    assert [[f.name for f in r.findings] for r in again] == [["service_token"]] and again[0].scanned == ["service_token@2"]


def test_personal_data(spark):
    # addresses and numbers made up for this test
    rows = [
        "x@y@mail.example.com, a@b.c_d@e.f and 1.2.3.4.5.6.7.8 or 999.1.1.1",
        "4111 1111 1111 1111 1 then 4111-1111-1111-1111 +1 (555) 010-9999 +12",
        "account GB82 WEST 1234 5698 7654 32",
        None,
        "a" * 50_000 + "@",
    ]
    found = {r.doc_id: [(s.kind, rows[r.doc_id][s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert found[0] == [("email", "y@mail.example.com"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[1] == [("card", "4111-1111-1111-1111"), ("phone", "+1 (555) 010-9999")]
    assert found[2] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[3] == found[4] == []


def test_shards_are_even_and_keep_copies_together(spark, docs, texts):
    found = sharding.shard_documents(docs, 4).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    pairs = [prose(i // 2, 5) for i in range(120)]
    placed = defaultdict(set)
    for r in sharding.shard_documents(table(spark, pairs), 4).collect():
        placed[r.doc_id // 2].add(r.shard)
    assert all(len(s) == 1 for s in placed.values())
    assert sharding.shard_documents(table(spark, []), 4).count() == 0


def test_only_texts_with_more_copies_than_a_shard_holds_are_parted(spark):
    copies = {"largest": 70, "a": 45, "b": 30, "c": 20, "d": 9, "e": 2}  # 50 rows a shard
    rows = [text for text, n in copies.items() for _ in range(n)] + [prose(i, 5) for i in range(24)]
    random.Random(2).shuffle(rows)
    placed = defaultdict(set)
    for r in sharding.shard_documents(table(spark, rows), 4).collect():
        placed[rows[r.doc_id]].add(r.shard)
    assert {text: len(placed[text]) for text in copies} == {"largest": 2, "a": 1, "b": 1, "c": 1, "d": 1, "e": 1}


def test_quality_learns_from_labels(spark):
    good = [prose(i, 60) for i in range(150)]
    bad = [" ".join(w + "$%#" for w in prose(i, 60).split()) for i in range(150, 300)]
    docs = table(spark, [*good, *bad, None, "", "short", "same five words again here " * 9])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id bigint, quality int")
    found = by_id(quality.judge(docs, quality.train(docs, labels)))
    unseen = [i for i in range(300) if i % 3 == 0]
    assert sum(found[i].kept == (i < 150) for i in unseen) >= 0.97 * len(unseen)
    assert not any(found[i].kept for i in range(300, 304)) and found[303].n_repeat_words == 45
    assert quality.judge(docs, quality.train(docs, labels.limit(0))).where("kept").count() == 300


def test_language_from_text_and_other_evidence(spark):
    letters = {"de": "aeinrsüß", "en": "aehtonsw", "es": "aeosñrlí", "fr": "aeuxéèlq"}
    rows = [(i, prose(i, 30, letters[k]), k, f"www.{k}.example", None) for i, k in enumerate(list(letters) * 30)]
    rows += [(900, None, "en", None, "x"), (901, "123 !!", "en", "h", "x"), (902, prose(5, 40, letters["fr"]), None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row string")
    found = by_id(language.identify_language(docs, language.train(docs)))
    assert all(found[i].language == k and found[i].kept for i, _, k, _, _ in rows[:120])
    assert found[902].language == "fr" and not found[900].kept and not found[901].kept


def test_other_languages_are_rejected(spark):
    letters = {"de": "aeinrsüß", "en": "aehtonsw", "es": "aeosñrlí", "fr": "aeuxéèlq"}
    listed = [(i, prose(i, 30, letters[k]), k, None) for i, k in enumerate(list(letters) * 30)]
    unlisted = [(200 + i, prose(i, 30, "абвгдежзик" if i % 2 else "bcdfgkmpvz"), (None, "ru", "und", "pl-PL")[i % 4], None) for i in range(12)]
    docs = spark.createDataFrame(listed + unlisted, "doc_id bigint, text string, lang string, source string")
    for known in (docs.where("doc_id < 200"), docs):
        found = by_id(language.identify_language(docs, language.train(known)))
        assert all(found[i].language == k and found[i].kept for i, _, k, _ in listed)
        assert all(found[i].language == "other" and not found[i].kept for i, *_ in unlisted)


@pytest.fixture
def no_small_tables(spark):
    """Joins that behave as if every table were too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {p: p.stat().st_size for folder in folders for p in Path(folder).rglob("shuffle_*.data")}


def shuffled_bytes(spark, result):
    """Size of the shuffle files that computing ``result`` adds, and its rows."""
    before = shuffle_files(spark)
    rows = result.collect()
    return sum(size for path, size in shuffle_files(spark).items() if path not in before), rows


def test_texts_without_a_candidate_are_not_shuffled(spark, no_small_tables):
    item = prose(90, 40)
    rows = [*(prose(1000 + i, 3000) for i in range(40)), f"{prose(91, 30)} {item}"]
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    moved, found = shuffled_bytes(spark, decontamination.find_leaks(table(spark, rows), benchmark))
    assert [(r.doc_id, r.score) for r in found] == [(40, 1.0)]
    assert moved < 100_000 < sum(map(len, rows)) / 5


def test_rejecting_leaks_does_not_shuffle_other_texts(spark, no_small_tables, tmp_path):
    item = prose(90, 40)
    rows = [*(prose(1000 + i, 3000) for i in range(40)), f"{prose(91, 30)} {item}"]
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    moved, left = shuffled_bytes(spark, corpus_pipeline.no_benchmark_leaks(spark, docs, str(tmp_path)))
    assert {r.doc_id for r in left} == set(range(40))
    assert moved < 100_000 < sum(map(len, rows)) / 5


def test_masking_secrets_does_not_shuffle_other_texts(spark, no_small_tables, tmp_path):
    # a credential made up for this test
    rows = [*(prose(1100 + i, 3000) for i in range(40)), "AKIA" + "Q7" * 8, None]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    moved, masked = shuffled_bytes(spark, corpus_pipeline.secrets_redacted(spark, docs, str(tmp_path)))
    assert {r.doc_id: r.text for r in masked} == {**dict(enumerate(rows)), 40: "[secret]"}
    assert moved < 100_000 < sum(map(len, rows[:40])) / 5


def test_pipeline_stages(spark, docs, tmp_path):
    spark.createDataFrame([(1, prose(3, 40))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    current = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path))
        assert current.columns == docs.columns
    left = {r.doc_id for r in current.collect()}
    assert 0 in left and not left & {1, 2, 3, 4, 5, 6, 7, 16, 17, 18}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left
    assert os.environ["TOKENIZER_DIR"]


def test_pipeline_stages_reject_single_rows(spark, tmp_path):
    """Ids that are missing or repeated neither take other rows along nor protect a row."""
    item, clean, copied = prose(50, 40), [prose(60 + i, 60) for i in range(3)], prose(70, 60)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, clean[0]), (None, "123 !!"), (None, copied), (7, copied), (7, copied), (7, clean[1]), (None, f"{prose(80, 30)} {item}"), (8, clean[2]), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in rows], "doc_id bigint, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(0, clean[0]), (7, copied), (7, clean[1]), (8, clean[2])])
