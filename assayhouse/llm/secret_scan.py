"""Incrementally scan every version of every document for credentials.

A text is identified by its SHA-256 (*blob id*), and a rule by a hash of its definition (*version*). A ledger
records the scanned (blob id, rule version) pairs and their findings, so a scan only processes new pairs, such
as edited texts or a changed rule. The ledger stores offsets, never the secrets themselves.

Everything runs as SQL expressions in the JVM.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.operators.keyed import skew_safe_join
from assayhouse.session import configure_session, materialize
from assayhouse.sources import files, parquet_folders

_LEDGER_SCHEMA = (
    "blob_id string, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regular expression.

    The pattern must not match the empty string. A match is reported if capture group ``secret_group`` has at
    least ``min_length`` characters. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a standardised format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s/:@]{1,128}+:[^\s/@]{6,256}+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """Scan history, stored as one Parquet directory per scan under ``path``. Incomplete scans are ignored."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.spark = configure_session(spark)
        self.path = files.qualify_path(spark, path)
        self.rules = list(dict.fromkeys(rules))

    def read(self) -> DataFrame:
        """Read all completed scans. Concurrent scans may have recorded the same (blob, rule version) pair."""
        scan_dirs = parquet_folders.finished(self.spark, self.path)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_dirs)

    def scan(
        self, versions: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger, then return ``findings`` for all ``versions``."""
        self.update(versions, path_columns)
        return self.findings(versions)

    def update(
        self, versions: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Scan new (blob, rule version) pairs and return the rows appended to the ledger.

        ``versions`` has one row with a ``text`` per location and revision, identified by ``path_columns``.
        """
        blobs = versions.select(
            _blob_id().alias("blob_id"),
            F.xxhash64(*path_columns).alias("place"),
            _text_or_empty().alias("text"),
        )
        scanned = (
            self.read()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        pending_rules = F.array_except(
            self._rule_versions(), F.coalesce("seen", F.array())
        )
        # Pending rows carry no text. While they are few, Spark can broadcast them and avoid shuffling the history.
        pending = materialize(
            blobs.groupBy("blob_id")
            .agg(F.min("place").alias("place"))
            .join(scanned, "blob_id", "left")
            .select("blob_id", "place", pending_rules.alias("rule_versions"))
            .where(F.size("rule_versions") > 0)
        )
        if pending.isEmpty():
            return self.read().limit(0)
        new_rows = self._apply_rules(blobs.join(pending, ["blob_id", "place"]))
        return parquet_folders.write_to_new_folder(new_rows, self.path)

    def findings(self, versions: DataFrame) -> DataFrame:
        """Return every row of ``versions`` with its ``blob_id`` and the ``secrets`` found by the current rules.

        Each secret has a ``kind`` and zero-based code point offsets ``start`` and ``end`` (exclusive). Secrets
        are sorted by start, then by rule order. Null text is treated as the empty blob and has no secrets.
        ``secrets`` is null if any current rule has not scanned the text yet.
        """
        rule_versions = self._rule_versions()
        kinds = F.lit([rule.kind for rule in self.rules])

        def get_rule_findings(version: Column) -> Column:
            """Return the findings of one scan by this rule version, or null if there is no such scan."""
            scans = F.filter(
                "scans", lambda scan: F.array_contains(scan["rule_versions"], version)
            )
            return F.filter(
                F.get(scans, 0)["findings"],
                lambda finding: finding["rule_version"] == version,
            )

        def to_sortable_span(finding: Column) -> Column:
            rule_no = F.array_position(rule_versions, finding["rule_version"]).cast(
                "int"
            )
            return F.struct(
                finding["start"].alias("start"),
                rule_no.alias("rule_no"),
                finding["end"].alias("end"),
            )

        def to_labelled_span(span: Column) -> Column:
            kind = F.element_at(kinds, span["rule_no"])
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        spans = F.transform(
            F.flatten(F.transform(rule_versions, get_rule_findings)), to_sortable_span
        )
        secrets_by_blob = (
            self.read()
            .groupBy("blob_id")
            .agg(F.collect_list(F.struct("rule_versions", "findings")).alias("scans"))
            .select(
                "blob_id",
                F.transform(F.sort_array(spans), to_labelled_span).alias("secrets"),
            )
        )
        return skew_safe_join(
            versions.drop("secrets").withColumn("blob_id", _blob_id()),
            secrets_by_blob,
            ["blob_id"],
        )

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _apply_rules(self, blobs: DataFrame) -> DataFrame:
        """Build one ledger row per blob. Texts are reduced to match and gap lengths before any shuffle."""
        match_cols = {
            f"found_{rule.version}": F.when(
                F.array_contains("rule_versions", rule.version),
                F.regexp_extract_all("text", F.lit(rule.pattern), 0),
            )
            for rule in self.rules
        }
        matches = F.concat(
            *(
                _match_gaps_and_lengths(rule, F.col(name))
                for rule, name in zip(self.rules, match_cols)
            )
        )
        cumulative_window = Window.partitionBy("blob_id", "rule_version").orderBy(
            "number"
        )
        end = F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        finding = F.struct(
            "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
        )
        return (
            blobs.withColumns(match_cols)
            .select("blob_id", "rule_versions", matches.alias("matches"))
            .dropDuplicates(["blob_id"])
            .select("blob_id", "rule_versions", F.inline_outer("matches"))
            .withColumn("end", end)
            .groupBy("blob_id", "rule_versions")
            .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
        )


def _match_gaps_and_lengths(rule: Rule, matches: Column) -> Column:
    """Return each match's length and preceding gap, since Spark SQL has no function for all match offsets."""

    def measure_match(pair: Column, index: Column) -> Column:
        secret = pair["match"]
        if rule.secret_group:
            secret = F.regexp_extract(secret, rule.pattern, rule.secret_group)
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            (F.length(secret) >= rule.min_length).alias("counts"),
        )

    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    pairs = F.zip_with(
        gaps,
        matches,
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )
    return F.when(F.size(matches) > 0, F.transform(pairs, measure_match)).otherwise(
        F.array()
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _blob_id() -> Column:
    return F.sha2(_text_or_empty(), 256)
