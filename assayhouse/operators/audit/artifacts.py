"""Hash the files in a model store and scan them for unsafe pickle imports.

Input rows provide either the content as ``file_bytes``, or a ``file_uri`` from which tasks stream it.
"""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from assayhouse.declarations import ImportRule
from assayhouse.functions.logic import any_of
from assayhouse.operators.audit.archives import (
    PICKLE_SUFFIXES,
    inspect_file,
    has_zip_magic,
)
from assayhouse.sources.model_store import open_content

# Suffixes of the weights, configuration and code that make up a model.
HASHED_SUFFIXES = (".safetensors", ".bin", ".json", ".model", ".py")
# Ordered from most to least severe. Unlisted severities rank below all of these.
SEVERITIES = ("critical", "high", "medium", "low")
_IMPORTS_TYPE = pa.list_(pa.struct({"module": pa.string(), "name": pa.string()}))
_INSPECTION_TYPE = pa.struct(
    dict.fromkeys(("n_members", "n_scanned", "n_unreadable"), pa.int64())
    | {"imports": _IMPORTS_TYPE}
)


def is_hashed_file() -> Column:
    """Return whether the file name in ``rel_path`` is a non-empty stem followed by one of ``HASHED_SUFFIXES``."""
    file_name = F.substring_index("rel_path", "/", -1)
    return any_of(file_name.like(f"_%{suffix}") for suffix in HASHED_SUFFIXES)


def hash_artifacts(model_files: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 digest of each model artifact."""
    if "file_bytes" in model_files.columns:
        size = F.octet_length("file_bytes").cast("bigint")
        digest = F.struct(
            size.alias("n_bytes"), F.sha2("file_bytes", 256).alias("sha256")
        )
    else:
        digest = F.arrow_udf(_hash_files, "n_bytes bigint, sha256 string")("file_uri")
    hashed = model_files.where(is_hashed_file()).withColumn("digest", digest)
    return hashed.select("model_name", "rel_path", "digest.*")


def count_hashed_files(model_files: DataFrame) -> DataFrame:
    """Count the files that would be hashed for each model, without reading their content."""
    return model_files.groupBy("model_name").agg(
        F.count_if(is_hashed_file()).alias("n_hashed")
    )


def scan_artifacts(
    model_files: DataFrame, rules: Sequence[ImportRule], open_archives: bool = False
) -> DataFrame:
    """Return one row per pickle file and distinct forbidden import, plus one row per unreadable file.

    With ``open_archives``, findings from the pickles inside a zip archive are attributed to the archive.
    """
    pickles = model_files.where(
        any_of(F.col("rel_path").endswith(suffix) for suffix in PICKLE_SUFFIXES)
    )
    inspected = pickles.withColumn(
        "inside", _inspection_column(model_files, open_archives, archives_only=False)
    )
    return inspected.select(
        "model_name", "rel_path", F.inline(_build_findings(rules))
    ).distinct()


def scan_zipped_checkpoints(
    model_files: DataFrame, rules: Sequence[ImportRule]
) -> DataFrame:
    """Return one row per file that starts with the zip magic bytes, regardless of its name.

    Each row has the file's metadata columns, the counts of top-level members, pickles scanned at any depth and
    unreadable pickles, the distinct forbidden imports as ``findings``, and the highest ``severity`` (``clean``
    if there is none). A corrupt archive counts as one unreadable pickle.
    """
    unsafe_imports = F.filter("issues", lambda issue: issue["finding"] != "unreadable")
    severities = F.col("issues.severity")
    ranked_severities = F.concat(
        F.array_intersect(F.lit(list(SEVERITIES)), severities), F.sort_array(severities)
    )
    return (
        model_files.withColumn(
            "inside",
            _inspection_column(model_files, open_archives=True, archives_only=True),
        )
        .where(F.isnotnull("inside"))
        .withColumn("issues", _build_findings(rules))
        .select(
            *model_files.drop("file_bytes", "file_uri").columns,
            F.zeroifnull("inside.n_members").alias("n_members"),
            "inside.n_scanned",
            "inside.n_unreadable",
            F.sort_array(F.array_distinct(unsafe_imports["finding"])).alias("findings"),
            F.coalesce(F.get(ranked_severities, 0), F.lit("clean")).alias("severity"),
        )
    )


def _build_findings(rules: Sequence[ImportRule]) -> Column:
    """Build a (``finding``, ``severity``) array from ``inside``, covering forbidden imports and unreadable data."""

    def make_issue(finding: Column, severity: Column) -> Column:
        return F.struct(finding.alias("finding"), severity.alias("severity"))

    def classify_import(entry: Column) -> Column:
        severities = (
            F.when(_violates_rule(entry, rule), rule.severity) for rule in rules
        )
        return make_issue(
            F.concat_ws(".", entry["module"], entry["name"]),
            F.coalesce(*severities, F.lit(None)),
        )

    unreadable_issue = make_issue(
        F.lit("unreadable"), F.when(F.col("inside.n_unreadable") > 0, "low")
    )
    candidates = F.concat(
        F.transform("inside.imports", classify_import), F.array(unreadable_issue)
    )
    return F.filter(candidates, lambda candidate: candidate["severity"].isNotNull())


def _violates_rule(entry: Column, rule: ImportRule) -> Column:
    module_matches = entry["module"] == rule.module
    if rule.submodules:
        module_matches |= entry["module"].startswith(f"{rule.module}.")
    return (
        module_matches & entry["name"].isin(rule.names)
        if rule.names
        else module_matches
    )


def _inspection_column(
    model_files: DataFrame, open_archives: bool, archives_only: bool
) -> Column:
    def inspect_content(content: bytes | str) -> dict | None:
        with open_content(content) as stream:
            if archives_only and not has_zip_magic(stream):
                return None
            result = inspect_file(stream, open_archives)
        imports = [
            tuple(part.encode(errors="replace") for part in pair)
            for pair in result.imports
        ]
        return vars(result) | {"imports": imports}

    def inspect_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [inspect_content(content.as_py()) for content in contents], _INSPECTION_TYPE
        )

    # Mark the UDF non-deterministic so that a filter on its result does not read the file a second time.
    inspect_udf = F.arrow_udf(
        inspect_batch, from_arrow_type(_INSPECTION_TYPE)
    ).asNondeterministic()
    return inspect_udf(
        "file_bytes" if "file_bytes" in model_files.columns else "file_uri"
    )


def _hash_files(uris: pa.Array) -> pa.Array:
    digests = []
    for uri in uris.to_pylist():
        with open_content(uri) as stream:
            sha256 = hashlib.file_digest(stream, "sha256").hexdigest()
            digests.append((stream.tell(), sha256))
    return pa.array(digests, pa.struct({"n_bytes": pa.int64(), "sha256": pa.string()}))
