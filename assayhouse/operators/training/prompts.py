"""Prompt formatting for supervised fine-tuning (SFT)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.text import empty_if_null
from assayhouse.operators.lakehouse.landing import drop_blank_lines, with_text_columns


def sft_prompt() -> Column:
    """Format a row as an SFT prompt. Nulls are treated as empty strings, and the context is not used."""
    return F.concat(
        F.lit("### Question: "),
        empty_if_null("question"),
        F.lit("\n### Answer: "),
        empty_if_null("answer"),
    )


def format_sft_prompts(records: DataFrame) -> DataFrame:
    """Format each Bronze or Silver record as an SFT prompt."""
    return records.select("record_id", "source_id", sft_prompt().alias("prompt"))


def build_prompts_from_lines(lines: DataFrame) -> DataFrame:
    """Build a prompt for each non-blank line; null unless it is a JSON object with a string question and answer."""
    parsed_lines = with_text_columns(drop_blank_lines(lines))
    is_valid_example = F.isnotnull("question") & F.isnotnull("answer")
    return parsed_lines.select(
        "file_path", "line_no", F.when(is_valid_example, sft_prompt()).alias("prompt")
    )
