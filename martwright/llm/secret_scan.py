"""Incremental secret scanning of versioned texts, using only built-in Spark functions.

Each distinct text is a blob, keyed by its content digest. A ledger records which rule versions
have scanned each blob, along with their findings. A run scans only the (blob, rule version) pairs
missing from the ledger, then joins the findings back to every row with that content. The ledger
stores only offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import unique_column_name, sanitize_text
from martwright.llm.ledger import content_digest, read_ledger, join_content
from martwright.runtime import materialize

LEDGER_SCHEMA = (
    "digest binary, rule_versions array<long>, "
    "findings array<struct<rule_version: long, start: long, end: long, secret_start: long>>"
)
_FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, secret_start: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. The secret is capture group ``group``, which must
    extend to the end of the match. Matches whose secret is shorter than ``min_length`` characters
    are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that a changed rule is rerun on every blob."""
        digest = hashlib.sha256(
            json.dumps([LEDGER_SCHEMA, *astuple(self)]).encode()
        ).digest()
        return int.from_bytes(digest[:8], "big", signed=True)


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,40}-----",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer\x20++([A-Za-z0-9._~+/=-]{24,})", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def scan_for_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger with any missing scans and add a ``findings`` column.

    Each finding has a ``kind``, the half-open span of the match in code points, and the
    ``secret_start`` within that span. Findings are sorted by start, then by the order of ``rules``.
    No unique key is required: paths, revisions and ids pass through, even if null or duplicated.
    Null and empty texts have no findings.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("at least one rule is needed")
    spark = versions.sparkSession
    text = sanitize_text(text_col)
    current_versions = F.array(*(F.lit(rule.version).cast("long") for rule in rules))

    digests = materialize(
        versions.select(content_digest(text).alias("digest")).distinct()
    )

    def read_entries() -> DataFrame:
        return read_ledger(spark, ledger_path, LEDGER_SCHEMA).join(
            digests, "digest", "left_semi"
        )

    scanned = (
        read_entries()
        .groupBy("digest")
        .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
    )
    missing_versions = F.coalesce(
        F.array_except(current_versions, "seen"), current_versions
    ).alias("rule_versions")
    pending = digests.join(scanned, "digest", "left").select("digest", missing_versions)
    pending = materialize(pending.filter(F.size("rule_versions") > 0))
    if not pending.isEmpty():
        _scan_blobs(join_content(pending, versions, text), rules).write.parquet(
            ledger_path, "append"
        )

    # Materialize the aggregate before joining, so that Spark can split a skewed digest.
    digest_col = unique_column_name(versions, "digest")
    findings_col = unique_column_name(versions, "findings")
    blob_findings = materialize(
        _stored_findings(read_entries(), rules, current_versions)
    )
    keyed = versions.withColumn(digest_col, content_digest(text))
    joined = keyed.join(
        blob_findings.toDF(digest_col, findings_col), digest_col, "left"
    )
    findings = F.coalesce(findings_col, F.array().cast(_FINDINGS_TYPE))
    return joined.withColumn("findings", findings).drop(digest_col, findings_col)


def redact(
    text: Column | str, findings: Column | str, mask: str = "[REDACTED]"
) -> Column:
    """Replace each secret, or run of overlapping secrets, with one ``mask``. Null stays null.

    The part of a match before the secret, such as the name in an assignment, is not redacted.
    """

    def sorted_offsets(field: str) -> Column:
        return F.sort_array(
            F.transform(findings, lambda finding: finding[field].cast("int"))
        )

    def apply_mask(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.concat(
                F.lit(BOM_UTF32_BE),
                utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
            )
            return F.when(start <= end, F.decode(gap_bytes, "UTF-32"))

        # With starts and ends sorted separately, unredacted text runs from an end to the next start.
        gap_starts = F.array_prepend(sorted_offsets("end"), 0)
        gap_ends = F.array_append(
            sorted_offsets("secret_start"), (F.length(utf32_bytes) / 4).cast("int")
        )
        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), mask)

    # UTF-32 uses four bytes per code point, so slicing a gap does not scan the preceding text.
    encoded = F.array(F.encode(F.make_valid_utf8(text), "UTF-32"))
    needs_redaction = (F.size(findings) > 0) & F.isnotnull(text)
    return F.coalesce(
        F.when(needs_redaction, F.transform(encoded, apply_mask)[0]), text
    )


def _match_offsets(rule: SecretRule) -> Column:
    """Return the relative end offset, length and secret length of each match in ``content``.

    Each end offset is relative to the end of the previous match. Spark does not report the
    positions of regex matches, so they are derived from the lengths of the matches and of the gaps
    between them.
    """
    content = F.col("content")
    pattern = F.lit(rule.pattern)
    version = F.lit(rule.version).cast("long")
    parts = F.arrays_zip(
        F.split(content, pattern).alias("gap"),
        F.regexp_extract_all(content, pattern, 0).alias("match"),
        F.regexp_extract_all(content, pattern, rule.group).alias("secret"),
    )
    offsets = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part: F.struct(
            version.alias("rule_version"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("length"),
            F.length(part["secret"]).alias("secret_length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        ),
    )
    should_scan = F.array_contains("rule_versions", version) & content.rlike(
        rule.pattern
    )
    return F.when(should_scan, offsets).otherwise(F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with the rules in its ``rule_versions`` and return one ledger row per blob."""
    matches = F.posexplode_outer(F.concat(*map(_match_offsets, rules))).alias(
        "position", "match"
    )
    match_window = Window.partitionBy("digest", "match.rule_version").orderBy(
        "position"
    )
    with_offsets = blobs.select("digest", "rule_versions", matches).withColumn(
        "end",
        F.sum("match.advance").over(
            match_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    start = (F.col("end") - F.col("match.length")).alias("start")
    secret_start = (F.col("end") - F.col("match.secret_length")).alias("secret_start")
    finding = F.when(
        F.col("match.counts"),
        F.struct("match.rule_version", start, "end", secret_start),
    )
    return with_offsets.groupBy("digest", "rule_versions").agg(
        F.collect_list(finding).alias("findings")
    )


def _stored_findings(
    ledger: DataFrame, rules: Sequence[SecretRule], current_versions: Column
) -> DataFrame:
    """Return the digest and sorted findings of each blob that has findings from a current rule."""
    rank = F.array_position(current_versions, F.col("rule_version")).cast("int")
    ranked = ledger.select("digest", F.inline("findings")).withColumn("rank", rank)
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    findings = F.transform(
        F.array_sort(F.collect_set(F.struct("start", "rank", "end", "secret_start"))),
        lambda f: F.struct(
            F.element_at(kinds, f["rank"]), f["start"], f["end"], f["secret_start"]
        ),
    )
    return (
        ranked.filter("rank > 0").groupBy("digest").agg(findings.cast(_FINDINGS_TYPE))
    )
