"""Incremental credential scanning across all file versions, backed by a ledger of previous scans.

Each text is a blob identified by its SHA-256, and each rule is versioned by a hash of its definition. The ledger
records which rule versions have scanned which blobs, and their matches. A scan therefore applies all rules to new
content, and only new or changed rules to existing content. Findings are then joined back to every path and version that
contains the blob. The ledger stores offsets, never the secrets. Only built-in Spark functions are used, so no Python
runs on executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegraph.llm.documents import text_or_empty
from tastegraph.plans.scratch import materialize, scratch_folder
from tastegraph.plans.skew import fits_broadcast, lookup_by
from tastegraph.sources.versions import VersionedTable

# A hit is one regex match: the gap since the rule's previous match and the match length (both in code points), and
# whether it qualifies as a secret.
HITS_TYPE = "array<struct<rule: string, gap: int, length: int, is_secret: boolean>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, hits {HITS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. The full match is reported as a finding if capture ``group`` has at
    least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever its definition does."""
        definition = f"{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def hits(self, text: Column) -> Column:
        """Return the matches in ``text``, in order."""
        pattern = F.lit(self.pattern)
        parts = F.arrays_zip(
            F.split(text, self.pattern).alias("gap"),
            F.regexp_extract_all(text, pattern, 0).alias("match"),
            F.regexp_extract_all(text, pattern, self.group).alias("secret"),
        )

        def build_hit(part: Column) -> Column:
            is_secret = F.length(part["secret"]) >= self.min_length
            return F.struct(
                F.lit(self.version),
                F.length(part["gap"]),
                F.length(part["match"]),
                is_secret,
            )

        matches = F.transform(
            F.filter(parts, lambda part: part["match"].isNotNull()), build_hit
        ).cast(HITS_TYPE)
        return F.when(text.rlike(self.pattern), matches).otherwise(
            F.array().cast(HITS_TYPE)
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials in publicly documented formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}+=*"),
    Rule("url_password", r"://[^\s:/@]{1,200}+:[^\s/@]{3,200}+@"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}+"),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretScanStore:
    """A ledger of scan results stored in ``folder``, which defaults to a new folder in the shared checkpoint folder.

    Each scan is a single atomic append, so an interrupted scan is safe to retry. Each text is scanned in full by a
    single task, regardless of length.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.table = VersionedTable(
            spark, folder or scratch_folder(spark, "secret-ledger"), LEDGER_SCHEMA
        )

    def scan(
        self,
        versions: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Scan ``versions`` and return each row's ``path_cols``, hex-encoded ``blob`` hash and ``findings``.

        ``path_cols`` locate each ``text``, e.g. by file name and commit; their values may be null or duplicated. A
        finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by start, then
        by rule order, and findings of different kinds may overlap. Null and empty texts have no findings.
        """
        rows = versions.select(
            F.struct(*path_cols).alias("path"), text_or_empty().alias("text")
        )
        rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
        manifest = materialize(rows.drop("text"), "manifest")
        unscanned = materialize(self._unseen(manifest, rules), "unseen")
        if not unscanned.isEmpty():
            self.table.add(_scan_unseen_pairs(rows.drop("path"), unscanned, rules))
        joined = lookup_by(
            manifest, materialize(self.findings(rules), "findings"), ["blob"], "left"
        )
        findings = F.coalesce("findings", F.array()).alias("findings")
        return joined.select("path.*", F.lower(F.hex("blob")).alias("blob"), findings)

    def findings(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Return ``blob`` and ``findings`` for every blob in the ledger with at least one finding from ``rules``."""
        hits = (
            self.table.read()
            .select("blob", F.posexplode("hits"))
            .select("blob", "pos", "col.*")
        )
        rule_position = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        )
        end = F.sum(F.col("gap") + F.col("length")).over(
            Window.partitionBy("blob", "rule").orderBy("pos")
        )
        hits = hits.withColumns({"place": rule_position, "end": end}).filter(
            "place > 0 AND is_secret"
        )
        spans = F.sort_array(
            F.collect_list(
                F.struct(
                    (F.col("end") - F.col("length")).alias("start"), "place", "end"
                )
            )
        )
        kinds = F.lit([rule.kind for rule in rules])

        def build_finding(span: Column) -> Column:
            return F.struct(
                kinds[span.place - 1].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            )

        return hits.groupBy("blob").agg(
            F.transform(spans, build_finding).alias("findings")
        )

    def _unseen(self, manifest: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return each ``blob`` in the manifest that still needs scanning, with its pending ``rules``."""
        scanned = (
            self.table.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        blobs = manifest.select("blob").distinct().join(scanned, "blob", "left")
        return blobs.select("blob", pending_rules.alias("rules")).filter(
            F.size("rules") > 0
        )


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        ),
        ",",
    )


def _scan_unseen_pairs(
    texts: DataFrame, unscanned: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Scan the pending (blob, rule) pairs and return their ledger rows. Blobs are deduplicated before the shuffle."""
    if fits_broadcast(unscanned):
        texts = texts.join(unscanned, "blob", "left_semi")
    pending = texts.dropDuplicates(["blob"]).join(unscanned, "blob")
    text = F.col("text")
    no_hits = F.array().cast(HITS_TYPE)
    hits = [
        F.when(F.array_contains("rules", rule.version), rule.hits(text)).otherwise(
            no_hits
        )
        for rule in rules
    ]
    return pending.select("blob", "rules", F.concat(*hits).alias("hits"))
