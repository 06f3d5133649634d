"""Language of documents from several kinds of evidence, joined by Bayes' rule.

The text gives a likelihood per language; the language that the page declares,
the suffix of its address and the languages usual on its host shift it.  Host
priors lean on the host's parent domain, and that on the whole corpus, the
more so the fewer documents a host has.  Every other language competes as one
class of its own, so that a text is not forced into a language it does not fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import lists, text_slices
from ledgerscope.llm.hashing import LOWER, text_bytes
from ledgerscope.operators.skew import salted_join
from ledgerscope.session import kept

# Each language's two-letter code and its three-letter ones.
CODES = {"de": ("de", "deu", "ger"), "en": ("en", "eng"), "es": ("es", "spa"), "fr": ("fr", "fra", "fre")}
LANGUAGES = tuple(CODES)
OTHER = "other"
CLASSES = (*LANGUAGES, OTHER)
# Language codes that name no language.
UNSTATED = ("und", "unk", "mul", "mis", "zxx")
# Labelled documents per language that the text model is fitted on, about, at most.
TRAINING_ROWS = 1_000
BUCKETS = 1 << 14
# Letter triples are not independent; a text counts as at most this many.
MOST_TRIPLES = 60
# How often a declared language, and a country suffix, is the text's own.
DECLARED_TRUST = 0.9
SUFFIX_TRUST = 0.7
SUFFIXES = {"de": "de", "at": "de", "uk": "en", "us": "en", "au": "en", "es": "es", "mx": "es", "ar": "es", "fr": "fr"}
# Documents of a host, or domain, at which its own counts weigh as much as its parent's.
PRIOR_WEIGHT = 20.0
# Reject a document whose likeliest language is less likely than this.
THRESHOLD = 0.5

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def triples(text: str | None) -> np.ndarray:
    """Hash buckets of a text's letter triples; everything but letters counts as one gap."""
    raw = np.where(_LETTERS, LOWER, np.uint8(32))[text_bytes(text)]
    raw = raw[np.concatenate([[True], (raw[1:] != 32) | (raw[:-1] != 32)])] if len(raw) else raw
    wide = raw.astype(np.int64)
    return (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * 0x9E3779B1 >> 12 & (BUCKETS - 1)


def _stated(code: Column) -> Column:
    """The class that a language code names; null if it names none."""
    main = F.regexp_extract(F.lower(code), "^([a-z]{2,3})([-_]|$)", 1)  # without script and region
    listed = F.coalesce(*[F.when(main.isin(*codes), F.lit(name)) for name, codes in CODES.items()])
    return F.coalesce(listed, F.when(~main.isin("", *UNSTATED), F.lit(OTHER)))


def train(labelled: DataFrame, text: str = "text", language: str = "lang") -> np.ndarray:
    """Log-likelihoods of letter triples per class, from documents of known language.

    Around TRAINING_ROWS documents of each class take part, chosen by a hash of
    the text; null texts are left out.  For other languages every triple is
    equally likely, or half so if there are documents to learn the rest from.
    """
    rows = labelled.select(labelled[text].alias("text"), _stated(labelled[language]).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, TRAINING_ROWS / n))) for k, n in sizes.items()], F.lit(0.0))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(CLASSES), BUCKETS), dtype=np.int64)
        for part in text_slices(batches, "text"):
            for t, k in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                counts[CLASSES.index(k)] += np.bincount(triples(t), minlength=BUCKETS)
        which, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(bucket), pa.array(counts[which, bucket])], names=["lang", "bucket", "n"])

    found = rows.mapInArrow(run, "lang bigint, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(CLASSES), BUCKETS), 0.5)
    counts[found["lang"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    shares[-1] = (shares[-1] + 1 / BUCKETS) / 2
    return np.log(shares)


def _text_evidence(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``evidence``, its tempered log-likelihood per class; null for a text without letters."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = []
            for t in part.column("text").to_pylist():
                found = triples(t)
                known = bool(len(found)) and bool(_LETTERS[text_bytes(t)].any())
                mean = model[:, found].mean(axis=1) if known else np.full(len(CLASSES), np.nan)
                rows.append((mean * min(len(found), MOST_TRIPLES)).astype(np.float64).tobytes())
            rest = [part.column(c) for c in ("row", "key", "declared", "suffix", "host")]
            yield pa.RecordBatch.from_arrays([*rest, lists(rows, np.float64, pa.float64())], names=["row", "key", "declared", "suffix", "host", "evidence"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"row bigint, key {kind}, declared string, suffix string, host string, evidence array<double>")


def _posterior(logs: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    scaled = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))


def _host_priors(scored: DataFrame) -> DataFrame:
    """(host, prior): language shares of each host, smoothed towards its parent domain and the corpus."""
    sums = [F.sum(F.get("own", F.lit(i))).alias(f"n{i}") for i in range(len(CLASSES))]
    by_host = kept(scored.where("host IS NOT NULL").groupBy("host").agg(*sums))
    again = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(CLASSES))]
    parent = F.regexp_replace("host", r"^[^.]*\.(?=[^.]*\.)", "")
    by_domain = kept(by_host.groupBy(parent.alias("domain")).agg(*again))
    total = by_domain.agg(*again).first()
    counts = [(x or 0.0) + 1.0 for x in total]

    def smoothed(columns: list[Column], base: list[Column]) -> list[Column]:
        n = sum(columns[1:], columns[0])
        return [(c + b * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT) for c, b in zip(columns, base)]

    own = [F.col(f"n{i}") for i in range(len(CLASSES))]
    domains = by_domain.select("domain", *[p.alias(f"p{i}") for i, p in enumerate(smoothed(own, [F.lit(c / sum(counts)) for c in counts]))])
    hosts = by_host.withColumn("domain", parent).join(domains, "domain")
    return hosts.select("host", F.array(*smoothed(own, [F.col(f"p{i}") for i in range(len(CLASSES))])).alias("prior"))


def identify_language(
    docs: DataFrame,
    model: np.ndarray,
    key: str = "doc_id",
    text: str = "text",
    declared: str | None = "lang",
    host: str | None = "source",
    suffix: str | None = None,
) -> DataFrame:
    """Likeliest language of every document: (key, language, probability, kept), one row per input row.

    A document in none of LANGUAGES has the language ``other`` and is rejected.
    ``declared``, ``host`` and ``suffix`` name columns with the language the
    page states, its host and its address's last label; each may be absent,
    null or unknown and then says nothing.  Without a ``suffix`` column the
    host's last label serves.  A null text or one without letters
    has no language and is rejected.  Null keys, repeated rows and other
    columns of ``docs`` do not matter.
    """

    def column(name: str | None) -> Column:
        return F.lit(None).cast("string") if name is None else F.lower(docs[name].cast("string"))

    source = docs.select(
        F.monotonically_increasing_id().alias("row"),
        docs[key].alias("key"),
        docs[text].alias("text"),
        _stated(column(declared)).alias("declared"),
        (column(suffix) if suffix else F.regexp_extract(column(host), r"\.([a-z]+)\.?$", 1)).alias("suffix"),
        column(host).alias("host"),
    )
    scored = _text_evidence(source, model)
    scored = kept(scored.withColumn("own", F.when(~F.isnan(F.get("evidence", F.lit(0))), _posterior(F.col("evidence")))))
    priors = kept(_host_priors(scored))
    joined = salted_join(scored, priors, "host", "row", "left")

    spread = len(CLASSES) - 1
    country = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])
    known = F.col("declared").isNotNull()
    fused = []
    for i, name in enumerate(CLASSES):
        stated = F.when(F.col("declared") == name, DECLARED_TRUST).otherwise((1 - DECLARED_TRUST) / spread)
        address = F.try_element_at(country, "suffix")
        placed = F.when(address == name, SUFFIX_TRUST).otherwise((1 - SUFFIX_TRUST) / spread)
        prior = F.coalesce(F.get("prior", F.lit(i)), F.lit(1 / len(CLASSES)))
        fused.append(
            F.get("evidence", F.lit(i)) + F.log(prior) + F.when(known, F.log(stated)).otherwise(0.0) + F.when(address.isNotNull(), F.log(placed)).otherwise(0.0)
        )
    result = joined.withColumn("all", F.when(F.col("own").isNotNull(), _posterior(F.array(*fused))))
    top = F.array_max("all")
    names = F.array(*map(F.lit, CLASSES))
    language = F.get(names, F.array_position("all", top).cast("int") - 1)
    certain = F.coalesce((top >= THRESHOLD) & (language != OTHER), F.lit(False))
    return result.select(F.col("key").alias(key), language.alias("language"), top.alias("probability"), certain.alias("kept"))
