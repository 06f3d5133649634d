"""Secrets in every version of every document, scanning each distinct text once.

Texts are addressed by their SHA-256.  A ledger records which rule versions
have seen which text and what they found, so a later run scans only new texts
and changed rules; findings are then joined back to all documents that hold
the text.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.session import kept


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of one of its groups; raise ``version`` with every change."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    # a shorter run of these characters cannot hold a longer one
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-)[A-Za-z0-9-]{10,}"),
)

LEDGER_SCHEMA = "blob binary, scanned array<string>, findings array<struct<start:int,rule:int,name:string,end:int>>"


def blob_of(text: str | Column) -> Column:
    """The content address of a text; null and empty texts share one."""
    return F.unhex(F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256))


def _matches(rule: Rule) -> Column:
    """A rule's matches in ``text`` and the characters before each, or null if the rule is not due or finds nothing."""
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    before = F.transform(F.split("text", rule.pattern, -1), lambda gap: F.length(gap))
    due = F.array_contains("due", rule.label) & F.col("text").rlike(rule.pattern)
    return F.when(due, F.struct(matches.alias("matches"), before.alias("before")))


def scan(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Ledger rows for the texts of ``versions`` that some rule version has not seen yet.

    Output: (blob, scanned, findings), one row per text with work due; the
    findings of a text are ordered by start, then rule.  ``start`` and ``end``
    count characters from 0, end exclusive.  Union the result with the old
    ledger to get the new one.
    """
    labels = F.array(*[F.lit(r.label) for r in rules])
    blobs = versions.select(blob_of(versions[text]).alias("blob"), F.coalesce(versions[text], F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.any_value("text").alias("text"))
    if ledger is None:
        blobs = blobs.withColumn("due", labels)
    else:
        seen = ledger.select("blob", F.explode("scanned").alias("label")).groupBy("blob").agg(F.collect_set("label").alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
        due = F.array_except(labels, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.select("blob", "text", due.alias("due")).where(F.size("due") > 0)
    hits = kept(blobs.select("blob", "due", *[_matches(r).alias(f"r{i}") for i, r in enumerate(rules)]))

    # A match starts after all gaps and matches before it: a running sum per text and rule.
    by_rule = F.array(*[F.struct(F.lit(i).alias("rule"), F.col(f"r{i}").alias("hit")) for i in range(len(rules))])
    each = (
        hits.where(F.coalesce(*[f"r{i}" for i in range(len(rules))]).isNotNull())
        .select("blob", F.explode(F.filter(by_rule, lambda x: x["hit"].isNotNull())).alias("x"))
        .select("blob", "x.rule", F.posexplode(F.arrays_zip("x.hit.matches", "x.hit.before")).alias("at", "m"))
        .where(F.col("m.matches").isNotNull())
        .select("blob", "rule", "at", F.col("m.matches").alias("match"), F.col("m.before").alias("before"))
    )
    upto = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    each = each.withColumn("end", F.sum(F.col("before") + F.length("match")).over(upto).cast("int"))
    long_enough = F.lit(True)
    for i, r in enumerate(rules):
        if r.least:
            long_enough &= (F.col("rule") != i) | (F.length(F.regexp_extract("match", r.pattern, r.group)) >= r.least)
    names = F.array(*[F.lit(r.name) for r in rules])
    finding = F.struct(
        (F.col("end") - F.length("match")).alias("start"), "rule", F.get(names, F.col("rule")).alias("name"), "end"
    )
    findings = each.where(long_enough).groupBy("blob").agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    empty = F.array().cast("array<struct<start:int,rule:int,name:string,end:int>>")
    return hits.join(findings, "blob", "left").select(
        "blob", F.col("due").alias("scanned"), F.coalesce("findings", empty).alias("findings")
    )


def update_ledger(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Scan what the ledger at ``path`` has not seen yet, append that, and return the whole ledger.

    Texts that were scanned by all present rules in an earlier run cost a hash
    and a look-up.  The folder is created by the first run.
    """
    spark = docs.sparkSession
    try:
        known = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    scan(docs, known, rules, text).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def find_secrets(docs: DataFrame, ledger: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Join a ledger's findings back to all documents: (key, findings), one row per input row.

    A document whose text has no finding, a null or an empty text gets an
    empty list.  Findings of several ledger rows for one text are combined.
    """
    found = ledger.where(F.size("findings") > 0).select("blob", "findings")
    found = kept(found.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings")))
    owners = docs.select(docs[key].alias("key"), blob_of(docs[text]).alias("blob"))
    empty = F.array().cast("array<struct<start:int,rule:int,name:string,end:int>>")
    return owners.join(found, "blob", "left").select(F.col("key").alias(key), F.coalesce("findings", empty).alias("findings"))


def redact(text: Column, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> Column:
    """The text with every match of every rule replaced, also those too short to be reported."""
    for r in rules:
        text = F.regexp_replace(text, r.pattern, mark)
    return text
