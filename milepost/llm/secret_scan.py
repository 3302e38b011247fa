"""Incrementally scan every version of every file for credentials, skipping scanned content.

Each text is a content-addressed blob, keyed by its SHA-256. A ledger records which rule versions
have run on each blob and what they found. A scan processes only the (blob, rule version) pairs
missing from the ledger, then joins the findings back to every path that contains the blob. The
ledger stores match offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from milepost.llm.corpus import materialize, text_or_empty
from milepost.llm.skew import join_back, with_salt, salt_bitmask
from milepost.operators.joins import broadcast_if_small
from milepost.sources import files

LEDGER_SCHEMA = "blob binary, scanned array<string>, found array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is reported only if capture group
    ``value_group`` has at least ``min_length`` characters, and its span covers the whole match.
    ``keywords`` is an optional prefilter: the regex is skipped for texts that contain none of them,
    so every possible match must contain at least one.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0
    keywords: tuple[str, ...] = ("",)

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that editing a rule triggers a rescan."""
        definition = (
            f"{self.min_length} {self.value_group} {self.keywords} {self.pattern}"
        )
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        value_group=2,
        keywords=(":", "="),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", keywords=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
        keywords=("-----",),
    ),
    SecretRule(
        "web_token",
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        keywords=(".eyJ",),
    ),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}", keywords=("_",)),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", keywords=("xox",)),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@", keywords=("://",)),
)


class ScanLedger:
    """An append-only directory of scan results.

    Each scan writes to a staging subdirectory and commits it with a rename. A failed scan therefore
    records nothing, and concurrent scans at worst record some blobs twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        files.make_folder(spark, folder)

    def entries(self) -> DataFrame:
        reader = self.spark.read.schema(LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder)

    def append(self, entries: DataFrame) -> None:
        name = f"scan-{uuid4().hex}"
        entries.write.parquet(f"{self.folder}/_{name}")
        files.move(self.spark, f"{self.folder}/_{name}", f"{self.folder}/{name}")


def scan_for_secrets(
    file_versions: DataFrame,
    ledger_dir: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return ``keys``, ``blob`` and ``findings`` for every input row.

    ``keys`` are the columns that locate a ``text``, such as path and commit. ``findings`` is an
    array of ``(kind, start, end)`` with offsets in code points (end exclusive), sorted by start and
    then by position in ``rules``. It is empty for clean, empty or null text. Rows with null or
    duplicate keys are reported like any other.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    ledger = ScanLedger(file_versions.sparkSession, ledger_dir)
    hashed = file_versions.select(
        struct(*keys).alias("place"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    ).withColumn("copy", xxhash64("place", "blob"))
    locations = with_salt(materialize(hashed.drop("text")), "copy")
    blobs = locations.groupBy("blob").agg(F.min("copy").alias("copy"), salt_bitmask())

    # Fetch only one copy of each unscanned blob, so duplicates are not shuffled into one task. A
    # hash collision on ``copy`` only causes a redundant scan.
    unscanned = materialize(_find_unscanned_blobs(blobs, ledger.entries(), rules))
    if not unscanned.isEmpty():
        ledger.append(_scan(hashed.join(broadcast_if_small(unscanned), "copy"), rules))

    blob_findings = blobs.drop("copy").join(
        _collect_findings(ledger.entries(), rules), "blob"
    )
    return join_back(locations, blob_findings, ["blob"], "left").select(
        "place.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _find_unscanned_blobs(
    blobs: DataFrame, entries: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one ``copy`` of each blob with pending rules, and the versions already ``done``."""
    scanned_versions = entries.groupBy("blob").agg(
        flatten(collect_set("scanned")).alias("done")
    )
    return (
        blobs.join(scanned_versions, "blob", "left")
        .select("copy", coalesce("done", array()).alias("done"))
        .filter(size(array_except(_rule_versions(rules), "done")) > 0)
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run the pending rules on each blob and return the new ledger entries.

    A match's end offset is the running total of the gap and match lengths.
    """
    matches = blobs.select(
        "blob",
        array_except(_rule_versions(rules), "done").alias("scanned"),
        inline_outer(concat(*map(_matches, rules))),
    )
    cumulative_window = Window.partitionBy("blob", "scanned", "rule").orderBy("number")
    end = F.sum(col("gap") + col("length")).over(cumulative_window).cast("int")
    span = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return (
        matches.repartition("blob")
        .distinct()
        .withColumn("end", end)
        .groupBy("blob", "scanned")
        .agg(collect_list(when(col("counts"), span)).alias("found"))
    )


def _matches(rule: SecretRule) -> Column:
    """Return the length of each match and its preceding gap; empty if the rule has already run."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.value_group).alias("value"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        )

    has_keyword = reduce(or_, map(col("text").contains, rule.keywords))
    should_scan = (
        ~array_contains("done", rule.version)
        & has_keyword
        & col("text").rlike(rule.pattern)
    )
    return when(should_scan, transform(parts, to_match_struct)).otherwise(array())


def _collect_findings(entries: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's findings for the given rule versions, omitting blobs with none."""
    kinds = lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        kind = element_at(kinds, span["rule_no"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    spans = sort_array(collect_set(struct("start", "rule_no", "end")))
    return (
        entries.select("blob", inline("found"))
        .withColumn(
            "rule_no", array_position(_rule_versions(rules), col("rule")).cast("int")
        )
        .filter(col("rule_no") > 0)
        .groupBy("blob")
        .agg(transform(spans, to_finding).alias("findings"))
    )
