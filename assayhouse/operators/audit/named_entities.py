"""Named entity recognition for people, places and organisations, which have no fixed format to match on.

A capitalised phrase is treated as an entity if it is adjacent to a cue word anywhere in the corpus, if it is
listed in a gazetteer, or if its words are capitalised mid-sentence more often than not across the corpus
(Mikheev, 1999). Capitalisation alone does not determine the entity type.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.declarations import load_gazetteer
from assayhouse.functions.arrays import array_mean
from assayhouse.functions.logic import first_matching_label, translate
from assayhouse.operators.audit.personal_data import unpivot_text_columns
from assayhouse.operators.keyed import get_latest_records, skew_safe_join
from assayhouse.session import create_literal_df, materialize

# French and English cue words that precede or follow a name, keyed by the entity type they indicate.
PREFIX_CUES = {
    "person": "M. Mme Mlle Monsieur Madame Maître Docteur Dr Dr. Pr Prof. Mr Mr. Mrs Mrs. Ms Ms.",
    "place": "rue Rue avenue boulevard Boulevard impasse quai Lac Mont Lake Mount",
    "organisation": "Société Groupe Banque Hôpital Clinique Université Institut Association Cabinet",
}
SUFFIX_CUES = {
    "place": "Street Road Avenue Square City County",
    "organisation": "SA SAS SARL Inc Ltd LLC Corp GmbH Bank Hospital University",
}
# Gazetteer type for capitalised words that are not entities, such as weekdays.
NON_ENTITY_TYPE = "ordinary"
# A word is a sentence opener if it starts a sentence on its own at least ``MIN_OPENINGS`` times, and in more
# than ``OPENING_SHARE`` of its capitalised occurrences.
MIN_OPENINGS, OPENING_SHARE = 10, 0.75


def _map_cues_to_types(cues: dict[str, str]) -> dict[str, str]:
    return {
        cue: entity_type
        for entity_type, cue_words in cues.items()
        for cue in cue_words.split()
    }


def _build_cue_pattern(cues: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, cues))})(?!{_LETTER})"


_LETTER, _GAP = r"[\p{L}\p{M}-]", r"[ \xa0]"
_BEFORE = _build_cue_pattern(_map_cues_to_types(PREFIX_CUES))
_AFTER = _build_cue_pattern(_map_cues_to_types(SUFFIX_CUES))
_WORD_PATTERN = (
    rf"(?=\p{{Lu}}\p{{M}}*\p{{L}})(?!{_BEFORE}|{_AFTER}){_LETTER}++(?!\p{{N}})"
)
_WORD_SEQUENCE_PATTERN = rf"{_WORD_PATTERN}(?:{_GAP}{_WORD_PATTERN})*+"
_PHRASE_PATTERN = (
    rf"(?:({_BEFORE}){_GAP})?({_WORD_SEQUENCE_PATTERN})(?:{_GAP}({_AFTER}))?"
)
# Every sentence starts with a capital, so a mention requires a cue, a second capitalised word, or a preceding word.
_MENTION_CONTEXT_PATTERN = rf"(?<=[\p{{L}}\p{{M}}\p{{N}},]{_GAP})|(?={_BEFORE}|{_LETTER}++{_GAP}(?:{_WORD_PATTERN}|{_AFTER}))"
# A leading lookahead on the first character cheaply rejects almost all positions.
_MENTION_START_CHARS = r"\p{Lu}" + "".join(
    sorted({cue[0] for cue in _map_cues_to_types(PREFIX_CUES) if cue.islower()})
)
_MENTION_PATTERN = rf"(?=[{_MENTION_START_CHARS}])(?<!{_LETTER})(?:{_MENTION_CONTEXT_PATTERN}){_PHRASE_PATTERN}"
_ALL_CAPS_PATTERN = rf"\A(?=\P{{Ll}}*+\z).*{_GAP}.*{_GAP}"


def extract_named_entities(
    records_df: DataFrame, gazetteer_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per entity mention in the full text of each field, with its ``entity_type`` and ``evidence``.

    ``mention_no`` is the mention's position among the capitalised phrases in that text. ``gazetteer_df`` is a
    lookup table of any size with ``name`` and ``entity_type`` columns, and defaults to a small bundled one. A
    person entry also matches every phrase whose first word is that name.
    """
    if gazetteer_df is None:
        gazetteer_df = create_literal_df(
            records_df.sparkSession, load_gazetteer(), "name string, entity_type string"
        )
    fields_df = unpivot_text_columns(records_df)
    mentions_df = materialize(_extract_mentions(fields_df))
    candidates_df = skew_safe_join(
        mentions_df,
        materialize(
            _with_gazetteer_type(
                _extract_candidate_names(mentions_df, fields_df), gazetteer_df
            )
        ),
        ["phrase"],
    )
    cued_mentions_df = candidates_df.where(F.isnotnull("cued_type"))
    type_counts_df = cued_mentions_df.groupBy(
        "name", F.col("cued_type").alias("known_type")
    ).count()
    gazetteer_type = F.nullif("listed_type", F.lit(NON_ENTITY_TYPE))
    evidence = first_matching_label(
        {
            "cue": F.isnotnull("cued_type"),
            "gazetteer": gazetteer_type.isNotNull(),
            "cue_elsewhere": F.isnotnull("known_type") & F.isnull("listed_type"),
            "capitals": F.col("is_proper") & F.isnull("listed_type"),
        }
    )
    return (
        skew_safe_join(
            candidates_df,
            get_latest_records(type_counts_df, ["name"], ["count", "known_type"]).drop(
                "count"
            ),
            ["name"],
        )
        .where(evidence.isNotNull())
        .select(
            "record_id",
            "field_name",
            "mention_no",
            F.coalesce("cued_type", gazetteer_type, "known_type", F.lit("name")).alias(
                "entity_type"
            ),
            F.col("name").alias("matched_text"),
            evidence.alias("evidence"),
        )
    )


def _with_gazetteer_type(names_df: DataFrame, gazetteer_df: DataFrame) -> DataFrame:
    """Add each name's gazetteer type, falling back to a person entry that matches its first word."""
    lookup_df = gazetteer_df.groupBy("name").agg(
        F.max("entity_type").alias("listed_type")
    )
    given_names_df = lookup_df.where("listed_type = 'person'").toDF(
        "first_word", "type_of_first_word"
    )
    first_word_df = skew_safe_join(names_df, lookup_df, ["name"]).withColumn(
        "first_word", F.get(F.split("name", _GAP), 0)
    )
    joined_df = skew_safe_join(first_word_df, given_names_df, ["first_word"])
    return joined_df.select(
        *names_df.columns,
        F.coalesce("listed_type", "type_of_first_word").alias("listed_type"),
    )


def _extract_mentions(fields_df: DataFrame) -> DataFrame:
    """Extract capitalised phrases, with the entity type indicated by any adjacent cue word."""
    matches = F.posexplode(
        F.regexp_extract_all("text", F.lit(_MENTION_PATTERN), 0)
    ).alias("index", "match")
    prefix, phrase, suffix = (
        F.regexp_extract("match", _PHRASE_PATTERN, group) for group in (1, 2, 3)
    )
    cued_type = F.coalesce(
        translate(prefix, _map_cues_to_types(PREFIX_CUES)),
        translate(suffix, _map_cues_to_types(SUFFIX_CUES)),
    )
    # Capitalisation carries no signal in text without lowercase letters, or in a sequence of all-caps words.
    return (
        fields_df.where(F.col("text").rlike(r"\p{Ll}"))
        .select("record_id", "field_name", matches)
        .where(~F.col("match").rlike(_ALL_CAPS_PATTERN))
        .select(
            "record_id",
            "field_name",
            (F.col("index") + 1).alias("mention_no"),
            phrase.alias("phrase"),
            cued_type.alias("cued_type"),
        )
    )


def _extract_candidate_names(mentions_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Strip sentence openers from each distinct phrase to get its ``name``, and flag if that is usually capitalised."""
    phrases_df = mentions_df.groupBy("phrase").count()
    words_df = phrases_df.select(
        "phrase", "count", F.posexplode(F.split("phrase", _GAP)).alias("place", "word")
    )
    non_opener_word = F.when(
        ~F.col("is_opener").eqNullSafe(True), F.struct("place", "word", "capital_share")
    )
    words_by_phrase = skew_safe_join(
        words_df, _compute_capitalization_stats(words_df, fields_df), ["word"]
    ).groupBy("phrase")
    has_words = F.array_size("kept") > 0
    return words_by_phrase.agg(
        F.sort_array(F.collect_list(non_opener_word)).alias("kept")
    ).select(
        "phrase",
        F.when(has_words, F.array_join("kept.word", " "))
        .otherwise(F.col("phrase"))
        .alias("name"),
        (array_mean(F.col("kept.capital_share"), 0.0) > 0.5).alias("is_proper"),
    )


def _compute_capitalization_stats(
    phrase_words_df: DataFrame, fields_df: DataFrame
) -> DataFrame:
    """Compute whether each phrase word is a sentence opener, and the capitalised fraction of its other uses."""
    # Splitting on spaces is cheap, so tokenise first and run the regex only on distinct tokens.
    token_counts_df = (
        fields_df.select(F.explode(F.split("text", " ")).alias("piece"))
        .groupBy("piece")
        .count()
    )
    surface_form = F.explode(
        F.regexp_extract_all("piece", F.lit(rf"(?<![@./]|{_LETTER}){_LETTER}++"), 0)
    )
    is_lower = F.col("spelling") == F.lower("spelling")
    case_counts_df = (
        token_counts_df.withColumn("spelling", surface_form)
        .groupBy(F.lower("spelling").alias("folded"))
        .agg(
            F.sum(F.when(is_lower, F.col("count")).otherwise(0)).alias("n_lower"),
            F.sum(F.when(~is_lower, F.col("count"))).alias("n_upper"),
        )
    )
    mention_counts_df = phrase_words_df.groupBy("word").agg(
        F.sum("count").alias("n_inside")
    )
    n_sentence_starts = F.col("n_upper") - F.col("n_inside")
    is_opener = (n_sentence_starts >= MIN_OPENINGS) & (
        n_sentence_starts > OPENING_SHARE * F.col("n_upper")
    )
    word_stats_df = mention_counts_df.withColumn("folded", F.lower("word")).join(
        case_counts_df, "folded"
    )
    capital_share = F.col("n_inside") / (F.col("n_inside") + F.col("n_lower"))
    return word_stats_df.select(
        "word", is_opener.alias("is_opener"), capital_share.alias("capital_share")
    )
