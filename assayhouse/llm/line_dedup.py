"""Remove boilerplate lines using log-parser-style template mining.

As in Drain (He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree", 2017), tokens that look
like variable values are masked, and a fixed-depth tree routes each line to a leaf by token count and leading
tokens. Sufficiently similar lines in a leaf share a template, with wildcards for the fields that vary.

Drain merges a leaf's lines sequentially, so its templates depend on input order and a leaf cannot be split
across partitions. This module uses voting instead: each line keeps the fields that occur most often at the
same position in its leaf. Votes are plain counts, so leaves can be any size and templates are independent of
partitioning. A line whose own template does not recur is then assigned to the most similar recurring template
in its leaf, if one meets the similarity threshold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm import batches
from assayhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    select_keyed_texts,
    join_results,
)
from assayhouse.llm.words import (
    ADDRESS,
    DIGIT,
    LOWER,
    NON_ASCII,
    UPPER,
    Words,
    hash_combine,
)
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.session import configure_session, materialize

WILDCARD = b"<*>"
_LINE_SCHEMA = f"{DOC_KEY_DDL}, line_no long, leaf long, wording long"
_VARIANT_SCHEMA = "leaf long, wording long, count long, fields array<long>"


@dataclass(frozen=True)
class TemplateTree:
    """Settings and logic for parsing lines into templates.

    Texts are split on line feeds and tokenized on ASCII whitespace. Tokens containing a digit, ``@`` or ``/``
    are masked, unless that would leave the line with no words, as in a row of numbers. The first ``depth``
    tokens select the leaf. Every token is a field, regardless of line length. ``similarity`` is both the
    minimum fraction of a line's fields that its template keeps and the minimum fraction that must match for
    another line to be assigned to it. As in Drain, the wildcard of a varying field does not count as a match.
    """

    depth: int = 2
    similarity: float = 0.7

    def __post_init__(self) -> None:
        if self.depth < 0 or not 0 < self.similarity <= 1:
            raise ValueError(f"invalid settings: {self}")

    def parse(self, rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash each non-blank line into its ``leaf`` and its masked variant, ``wording``."""
        for batch, texts in batches.iter_text_chunks(rows):
            n_lines = np.array([text.count(b"\n") + 1 for text in texts])
            tokens = Words.of(b"\n".join(texts).split(b"\n"))
            token_counts = tokens.counts()
            non_blank = np.flatnonzero(token_counts)
            prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
            np.cumsum(_fields(tokens), out=prefix_sums[1:])

            starts = tokens.firsts[non_blank]
            sizes = token_counts[non_blank]
            columns = {
                "line_no": batches.concat_ranges(0, n_lines)[non_blank],
                "leaf": hash_combine(
                    sizes,
                    prefix_sums[starts + np.minimum(sizes, self.depth)]
                    - prefix_sums[starts],
                ),
                "wording": prefix_sums[starts + sizes] - prefix_sums[starts],
            }
            yield pa.record_batch(
                {
                    name: batch[name].take(
                        batches.sizes_to_parent_indices(n_lines)[non_blank]
                    )
                    for name in DOC_KEY
                }
                | {name: values.view(np.int64) for name, values in columns.items()}
            )

    def spell(
        self, lines: list[bytes], constant_positions: pa.ListArray
    ) -> pa.StringArray:
        """Render each template as a string from an example line and the positions of its constant fields."""
        tokens, templates = Words.of(lines), []
        masks = np.split(_is_masked(tokens), tokens.firsts[1:-1])
        for line, is_masked, positions in zip(
            lines, masks, constant_positions.to_pylist()
        ):
            is_literal = np.isin(np.arange(len(is_masked)), positions) & ~is_masked
            templates.append(
                b" ".join(
                    token if keep else WILDCARD
                    for token, keep in zip(line.split(), is_literal)
                )
            )
        return pa.array(templates, pa.binary()).view(pa.string())


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Drop lines whose template occurs in at least ``min_documents`` distinct document ids.

    With ``keep_first``, the document with the smallest id keeps its lines, so a heavily duplicated article is
    not removed entirely. Blank lines are always kept, and duplicate rows count once.

    Returns every row with the cleaned ``text`` (possibly empty; null stays null), ``n_lines`` (the count before
    cleaning; 0 for null or empty text) and ``dropped_lines`` (zero-based line numbers).
    """
    lines, _ = _find_recurring_lines(docs, min_documents, tree)
    dropped = skew_safe_join(
        lines, _aggregate_template_usage(lines), ["leaf", "template_id"], "inner"
    )
    if keep_first:
        dropped = dropped.where(F.col("order_id") > F.col("first_id"))
    dropped_by_doc = dropped.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("line_numbers")
    )

    def build_output_columns(joined_row: Column) -> dict[str, Column]:
        remove_lines_udf = batches.make_text_udf(
            _remove_lines, "text string, n_lines long"
        )
        result = remove_lines_udf("text", joined_row["line_numbers"])
        return {
            "text": F.when(F.isnotnull("text"), result["text"]),
            "n_lines": result["n_lines"],
            "dropped_lines": F.coalesce(joined_row["line_numbers"], F.array()),
        }

    return join_results(docs, dropped_by_doc, build_output_columns)


def recurring_templates(
    docs: DataFrame, min_documents: int = 5, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Preview what ``drop_recurring_lines`` would drop, as ``template``, ``n_documents`` and ``n_lines``."""
    lines, templates = _find_recurring_lines(docs, min_documents, tree)
    with_usage = templates.join(
        _aggregate_template_usage(lines).drop("example"), ["leaf", "template_id"]
    )
    with_text = with_usage.select("*", "example.*").join(
        select_keyed_texts(docs), list(DOC_KEY)
    )
    example_line = F.split_part("text", F.lit("\n"), (F.col("line_no") + 1).cast("int"))
    template = batches.make_text_udf(tree.spell, "string")(example_line, "kept.place")
    rendered = with_text.select(
        "template_id", template.alias("template"), "n_documents", "n_lines"
    )
    return rendered.distinct().drop("template_id")


def _find_recurring_lines(
    docs: DataFrame, min_documents: int, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the recurring lines with their template ids, and the templates with their fields and an example."""
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    configure_session(docs.sparkSession)
    parsed = materialize(select_keyed_texts(docs).mapInArrow(tree.parse, _LINE_SCHEMA))
    frequent_leaves = (
        parsed.groupBy("leaf")
        .count()
        .where(F.col("count") >= min_documents)
        .select("leaf")
    )
    candidates = materialize(
        skew_safe_join(parsed, frequent_leaves, ["leaf"], "left_semi")
    )
    variants = materialize(
        _vote_on_templates(
            _get_line_variants(docs, candidates), min_documents, tree.similarity
        )
    )
    initial_assignments = variants.select("leaf", "wording", "template_id")
    templates = materialize(
        _aggregate_template_usage(
            skew_safe_join(
                candidates, initial_assignments, ["leaf", "wording"], "inner"
            )
        )
        .where(F.col("n_documents") >= min_documents)
        .select("leaf", "example", "example.wording")
        .join(variants, ["leaf", "wording"])
        .drop("wording", "ranked")
    )
    matched = skew_safe_join(
        initial_assignments,
        templates.select("leaf", "template_id"),
        ["leaf", "template_id"],
        "left_semi",
    )
    unmatched = skew_safe_join(
        variants,
        templates.select("leaf", "template_id"),
        ["leaf", "template_id"],
        "left_anti",
    )
    assignments = matched.unionByName(_match_to_templates(unmatched, templates))
    return (
        materialize(
            skew_safe_join(candidates, assignments, ["leaf", "wording"], "inner")
        ),
        templates,
    )


def _aggregate_template_usage(lines: DataFrame) -> DataFrame:
    return lines.groupBy("leaf", "template_id").agg(
        F.count_distinct("order_id").alias("n_documents"),
        F.count("*").alias("n_lines"),
        F.min("order_id").alias("first_id"),
        F.min(F.struct(*DOC_KEY, "line_no", "wording")).alias("example"),
    )


def _get_line_variants(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each distinct line variant with its count and all its fields, read from its first occurrence."""
    first_line = F.min(F.struct(*DOC_KEY, "line_no")).alias("example")
    variant_counts = lines.groupBy("leaf", "wording").agg(
        F.count("*").alias("count"), first_line
    )
    examples = F.collect_list(
        F.struct("line_no", *variant_counts.drop("example").columns)
    ).alias("wanted")
    examples_by_doc = materialize(
        variant_counts.select("*", "example.*").groupBy(*DOC_KEY).agg(examples)
    )
    texts = (
        select_keyed_texts(docs)
        .join(examples_by_doc, list(DOC_KEY))
        .select("text", "wanted")
    )
    # Deduplicate, since duplicate input rows emit the same variants again.
    return materialize(texts.mapInArrow(_read_fields, _VARIANT_SCHEMA).distinct())


def _read_fields(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in batches.iter_text_chunks(rows):
        examples = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        row_indices = batches.sizes_to_parent_indices(
            batch["wanted"].value_lengths().to_numpy()
        )
        lines = [text.split(b"\n") for text in texts]
        tokens = Words.of(
            [
                lines[row][line_no]
                for row, line_no in zip(row_indices, examples["line_no"].to_pylist())
            ]
        )
        fields = batches.build_list_array(
            tokens.owners(), _fields(tokens).view(np.int64), len(examples)
        )
        yield examples.drop_columns("line_no").append_column("fields", fields)


def _vote_on_templates(
    variants: DataFrame, min_votes: int, similarity: float
) -> DataFrame:
    """Derive each variant's template by keeping its most frequent fields, ties included, and wildcarding the rest.

    A variant that would have to keep a field with fewer than ``min_votes`` votes cannot recur and is excluded.
    """
    with_size = variants.withColumn("n_fields", F.size("fields"))
    exploded = with_size.select(
        "*", F.posexplode("fields").alias("place", "field")
    ).drop("fields")
    field_key = ["leaf", "place", "field"]
    vote_counts = (
        exploded.groupBy(field_key)
        .agg(F.sum("count").alias("votes"))
        .where(F.col("votes") >= min_votes)
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("votes", "place", "field")), asc=False
    )
    n_required = F.ceil(F.round(F.col("n_fields") * similarity, 9)).cast("int")
    vote_cutoff = F.try_element_at("ranked", n_required)["votes"]
    return (
        skew_safe_join(exploded, vote_counts, field_key, "inner")
        .groupBy("leaf", "wording", "n_fields")
        .agg(ranked.alias("ranked"))
        .where(F.size("ranked") >= n_required)
        .withColumn(
            "kept", F.filter("ranked", lambda field: field["votes"] >= vote_cutoff)
        )
        .withColumns(
            {
                "template_id": F.xxhash64("kept.place", "kept.field"),
                "n_needed": n_required,
            }
        )
        .drop("n_fields")
    )


def _match_to_templates(unmatched: DataFrame, templates: DataFrame) -> DataFrame:
    """Assign each variant to the template it shares the most fields with, requiring at least ``n_needed``.

    Ties go to the template with the earliest example. Candidate pairs come from prefix filtering: both sides
    rank fields in the same order, so the last of ``n_needed`` shared fields has rank ``n_needed`` or later on
    both. Joining on these rarest fields misses no match and avoids an all-pairs comparison within each leaf.
    """

    def explode_rarest_fields(df: DataFrame, id_col: str, fields_col: str) -> DataFrame:
        return df.select(
            "leaf",
            id_col,
            F.inline(F.slice(fields_col, "n_needed", F.size(fields_col))),
        ).drop("votes")

    probes = explode_rarest_fields(unmatched, "wording", "ranked")
    index = explode_rarest_fields(templates, "template_id", "kept")
    pairs = (
        skew_safe_join(probes, index, ["leaf", "place", "field"], "inner")
        .drop("place", "field")
        .distinct()
    )
    variant_fields = unmatched.select(
        "leaf", "wording", F.col("ranked.field").alias("fields")
    )
    template_fields = templates.withColumn("constants", F.col("kept.field")).drop(
        "kept"
    )
    joined = skew_safe_join(
        skew_safe_join(pairs, variant_fields, ["leaf", "wording"]),
        template_fields,
        ["leaf", "template_id"],
    )
    return (
        joined.withColumn("n_shared", F.size(F.array_intersect("fields", "constants")))
        .where(F.col("n_shared") >= F.col("n_needed"))
        .groupBy("leaf", "wording")
        .agg(
            F.min_by("template_id", F.struct(-F.col("n_shared"), "example")).alias(
                "template_id"
            )
        )
    )


def _fields(tokens: Words) -> np.ndarray:
    """Hash each token together with its position in the line. All masked tokens are treated as equal."""
    return hash_combine(
        batches.concat_ranges(1, tokens.counts()), tokens.hashes() * ~_is_masked(tokens)
    )


def _is_masked(tokens: Words) -> np.ndarray:
    char_classes = tokens.kinds()
    line_indices = tokens.owners()
    is_value = char_classes & (DIGIT | ADDRESS) > 0
    has_word = np.zeros(len(tokens.firsts), bool)
    has_word[
        line_indices[~is_value & (char_classes & (LOWER | UPPER | NON_ASCII) > 0)]
    ] = True
    return is_value & has_word[line_indices]


def _remove_lines(texts: list[bytes], line_numbers: pa.ListArray) -> pa.StructArray:
    cleaned_texts, n_lines = [], []
    for text, to_drop in zip(texts, line_numbers.to_pylist()):
        lines, dropped = text.split(b"\n") if text else [], set(to_drop or ())
        cleaned_texts.append(
            b"\n".join(
                line for line_no, line in enumerate(lines) if line_no not in dropped
            )
        )
        n_lines.append(len(lines))
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(n_lines, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines"])
