"""Corpus operators against slow, plain versions of the same rules; all texts and credentials are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerscope.llm import decontamination, language, personal_data, quality, secrets, sharding
from tests.llm.test_corpus_operators import by_id, prose, table

EMPTY = "doc_id bigint, text string, lang string, source string"


def jumble(seed: int, bits: list[str], count: int = 300) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(bits, k=rng.randrange(1, 30))) for _ in range(count)]


def test_leaks_equal_aligning_every_text_with_every_item(spark):
    rng = random.Random(30)
    items = [prose(300 + i, 20).split() for i in range(4)]

    def edited(words):
        words = [w if rng.random() > 0.35 else rng.choice(["", "new", f"{w} more"]) for w in words]
        return " ".join([prose(rng.randrange(99), 5), *filter(None, words), prose(rng.randrange(99), 5)])

    texts = [edited(rng.choice(items)) for _ in range(120)]

    def best(item, words):
        """Smith-Waterman, cell by cell."""
        above, top = [0] * (len(words) + 1), 0
        for a in item:
            row = [0]
            for j, b in enumerate(words):
                row.append(max(0, above[j] + (2 if a == b else -1), above[j + 1] - 1, row[j] - 1))
            above, top = row, max(top, *row)
        return top / (2 * len(item))

    def shares_a_seed(item, words):
        return bool({tuple(item[i : i + 3]) for i in range(18)} & {tuple(words[i : i + 3]) for i in range(len(words) - 2)})

    expected = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            if shares_a_seed(item, text.split()) and (score := best(item, text.split())) >= decontamination.THRESHOLD:
                expected[i, k] = pytest.approx(score)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id int, text string")
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == expected and 20 < len(expected) < 120


def test_text_measures_equal_a_plain_loop():
    bits = ["a", "b ", "a b a b c ", "\n", "\n \n", "\t", "é", "$#", "<|", "line one\n", " ", "\x0b"]
    for text in jumble(31, bits, 2000):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert quality.measure(text) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_secrets_equal_a_search_rule_by_rule(spark):
    bits = ["token=", "API-KEY : ", "passwd", "'", '"', " ", "=", "AKIA", "Q7Q7Q7Q7", "0123456789abcdef", "é", "x.y_z-", "\n", "SECRET:"]
    texts = jumble(32, bits)

    def plain(text):
        found = []
        assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        for name, pattern, group, least in [("assign", assign, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]:
            found += [(m.start(), name, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        return sorted(found)

    docs = table(spark, texts)
    found = by_id(secrets.find_secrets(docs, secrets.scan(docs)))
    base = {"assign", "access", "hex"}
    got = {i: sorted((f.start, f.name, f.end) for f in r.findings if f.name in base) for i, r in found.items()}
    assert got == {i: plain(t) for i, t in enumerate(texts)} and sum(map(len, got.values())) > 100


def test_a_second_run_scans_only_new_texts(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    secret = "token=abcdefgh12345678"
    first = secrets.update_ledger(table(spark, ["a", "b", secret]), ledger)
    assert first.count() == 3
    second = secrets.update_ledger(table(spark, ["b", secret, "c", f"{secret} again"]), ledger)
    assert second.count() == 5  # the two new texts were added, none scanned twice
    found = secrets.find_secrets(table(spark, [secret, "c", f"{secret} again"]), second).collect()
    assert [len(r.findings) for r in sorted(found)] == [1, 0, 1]


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def test_personal_data_equal_a_search_kind_by_kind(spark):
    bits = ["a@b", ".c", ".", "1.2.3.4", "256", "4111 1111 ", "1111-1111", "1", " ", "+1", "(555)", " 010-99", "é", "@", "x"]
    texts = jumble(33, bits)

    def plain(text):
        found = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            found += [("ip", m.start(), m.end())] if all(int(p) <= 255 for p in m[0].split(".")) else []
        for kind, pattern, low, high, check in [
            ("card", r"[0-9]([\x20-]?[0-9])+", 16, 19, luhn), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15, lambda d: True)
        ]:
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                found += [(kind, m.start(), m.end())] if low <= len(digits) <= high and check(digits) else []
        return sorted(found)

    found = by_id(personal_data.find_personal_data(table(spark, texts)))
    base = {"email", "ip", "card", "phone"}
    got = {i: sorted((s.kind, s.start, s.end) for s in r.spans if s.kind in base) for i, r in found.items()}
    assert got == {i: plain(t) for i, t in enumerate(texts)} and len({k for v in got.values() for k, *_ in v}) == 4


def test_language_codes_and_address_suffixes(spark):
    codes = {"de": "de", "GER": "de", "deu-AT": "de", "spa": "es", "es_MX": "es", "eng": "en", "fre": "fr", "est": "other",
             "fry": "other", "en-GB": "en", "und": None, "": None, "english": None, "x": None, None: None}
    rows = spark.createDataFrame([(c,) for c in codes], "code string")
    assert {r.code: r.stated for r in rows.select("code", language._stated(rows.code).alias("stated")).collect()} == codes

    letters = {"de": "aeinrsüß", "en": "aehtonsw", "es": "aeosñrlí", "fr": "aeuxéèlq"}
    known = spark.createDataFrame([(i, prose(i, 30, letters[k]), k, None) for i, k in enumerate(list(letters) * 30)], EMPTY)
    model = language.train(known)
    # a text that German and English letters fit about equally well
    close = " ".join(a + b for a, b in zip(prose(1, 3, "aens").split(), prose(2, 3, "aens").split()))
    hosts = ["news.de", "news.uk", "shop.example.de."]
    asked = spark.createDataFrame([(i, close, None, h) for i, h in enumerate(hosts)], EMPTY)
    found = by_id(language.identify_language(asked, model))
    share = {h: found[i].probability if found[i].language == "de" else 0.0 for i, h in enumerate(hosts)}
    assert share["news.de"] > share["news.uk"] and share["shop.example.de."] > share["news.uk"]


def test_given_links_keep_groups_together(spark):
    """Forty groups of ten documents, all linked with each other: no link need be cut."""
    docs = table(spark, [prose(i, 6) for i in range(400)])
    links = spark.createDataFrame([(10 * g + i, 10 * g + j) for g in range(40) for i in range(10) for j in range(i)], "u bigint, v bigint")
    rows = sharding.shard_documents(docs, 4, links).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert Counter(shard.values()) == {s: 100 for s in range(4)}
    cut = sum(shard[r.u] != shard[r.v] for r in links.collect())
    assert cut < 90  # of 1800; placing documents by chance cuts three quarters


def test_quality_model_is_fitted_in_a_session_that_observes(spark, tmp_path):
    docs = table(spark, [prose(i, 60) if i % 2 else " ".join(w + "$%#" for w in prose(i, 60).split()) for i in range(200)])
    seen = Observation()
    docs.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(str(tmp_path / "copy"))
    assert seen.get["rows"] == 200
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    assert quality.judge(docs, quality.train(docs, labels)).where("kept").count() == 100


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], EMPTY)
    benchmark = spark.createDataFrame([(1, prose(1, 20))], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert decontamination.find_leaks(docs, benchmark).isEmpty()
    assert quality.judge(docs, quality.train(docs, labels)).isEmpty()
    assert language.identify_language(docs, language.train(docs)).isEmpty()
    assert secrets.find_secrets(docs, secrets.scan(docs)).isEmpty()
    assert personal_data.find_personal_data(docs).isEmpty()
