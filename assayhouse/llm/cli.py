"""CLI with one subcommand per corpus operator. Each reads its input and writes the full result to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from assayhouse.cli.options import (
    OUTPUT_OPTION,
    CommandRegistry,
    option,
    required_option,
    flag_option,
)
from assayhouse.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    line_dedup,
    quality,
    simhash,
    warc,
)
from assayhouse.llm.secret_scan import SecretLedger
from assayhouse.llm.substring_dedup import remove_repeated_passages
from assayhouse.llm.top_k import quantise, top_k
from assayhouse.session import build_session, materialize

command = CommandRegistry()

_DOCUMENTS_OPTION = required_option("--input", "a table with doc_id and text")
_RANKS_OPTION = required_option("--ranks", "a vocabulary as a rank file")


@command(
    _DOCUMENTS_OPTION,
    option("--min-words", "the shortest passage to cut", type=int, default=50),
    OUTPUT_OPTION,
)
def cut_repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove passages that also appear in an earlier document."""
    return remove_repeated_passages(spark.read.parquet(args.input), args.min_words)


@command(
    _DOCUMENTS_OPTION,
    option(
        "--min-documents",
        "how many documents make a template recurring",
        type=int,
        default=5,
    ),
    flag_option(
        "--list", "write the recurring templates instead of the cleaned documents"
    ),
    OUTPUT_OPTION,
)
def drop_boilerplate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop boilerplate lines whose template recurs across documents."""
    operator = (
        line_dedup.recurring_templates if args.list else line_dedup.drop_recurring_lines
    )
    return operator(spark.read.parquet(args.input), args.min_documents)


@command(
    _DOCUMENTS_OPTION,
    required_option("--model", "the model's JSON file"),
    option(
        "--labels",
        "a table with doc_id and quality, to train and save a new model from",
    ),
    OUTPUT_OPTION,
)
def score_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every document with a saved or newly trained quality model."""
    docs = spark.read.parquet(args.input)
    if args.labels:
        quality.train_quality_model(docs, spark.read.parquet(args.labels)).save(
            spark, args.model
        )
    return quality.score_quality(docs, quality.QualityModel.load(spark, args.model))


@command(
    required_option("--input", "a table with page_id, url and html"), OUTPUT_OPTION
)
def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write pages to .warc.gz archives."""
    warc.write_warc(spark.read.parquet(args.input), args.output)


@command(
    required_option("--input", "a folder of .warc.gz files"),
    flag_option("--lenient", "list damaged records instead of failing"),
    flag_option(
        "--stream",
        "read archives piece by piece, for those too large for a task's memory",
    ),
    OUTPUT_OPTION,
)
def read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read and verify WARC archives, resolving each revisit record to its original payload."""
    return warc.resolve_revisits(
        materialize(warc.read_warc(spark, args.input, not args.lenient, args.stream))
    )


@command(
    _DOCUMENTS_OPTION,
    flag_option("--list", "write each document's group instead of the kept documents"),
    OUTPUT_OPTION,
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    operator = (
        simhash.near_duplicate_groups if args.list else simhash.drop_near_duplicates
    )
    return operator(spark.read.parquet(args.input))


@command(
    required_option("--input", "a table with one text per place and revision"),
    required_option("--ledger", "the folder that records what has been scanned"),
    option(
        "--path-columns",
        "the columns that name a place and revision",
        nargs="+",
        default=["doc_id"],
    ),
    OUTPUT_OPTION,
)
def scan_secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the secrets in every row, scanning only content not yet recorded in the ledger."""
    versions = spark.read.parquet(args.input)
    return (
        SecretLedger(spark, args.ledger).scan(versions, args.path_columns).drop("text")
    )


@command(
    required_option("--input", "the candidates, a table with vec_id and embedding"),
    required_option("--queries", "a table of the same kind"),
    option("--k", "the results per query", type=int, default=20),
    OUTPUT_OPTION,
)
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the exact top-k candidates for each query by quantised inner product."""
    dfs = (spark.read.parquet(path) for path in (args.queries, args.input))
    return top_k(
        *(df.withColumn("weights", quantise("embedding")) for df in dfs), args.k
    )


@command(
    _DOCUMENTS_OPTION,
    required_option("--benchmark", "a table with item_id and text"),
    flag_option("--mark", "keep all documents, and mark their quotations"),
    OUTPUT_OPTION,
)
def decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark."""
    operator = (
        decontamination.mark_contamination
        if args.mark
        else decontamination.drop_contaminated
    )
    return operator(spark.read.parquet(args.input), spark.read.parquet(args.benchmark))


@command(
    required_option("--input", "a table with conv_id, turn, role and text"),
    flag_option("--chat-ml", "use the ChatML markers"),
    OUTPUT_OPTION,
)
def format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render conversations as training texts with a loss mask."""
    template = chat_format.CHAT_ML if args.chat_ml else chat_format.ChatTemplate()
    return chat_format.format_conversations(spark.read.parquet(args.input), template)


@command(_DOCUMENTS_OPTION, _RANKS_OPTION, OUTPUT_OPTION)
def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode each text as token ids."""
    vocabulary = byte_bpe.Vocabulary.load(spark, args.ranks)
    return byte_bpe.encode_texts(spark.read.parquet(args.input), vocabulary).drop(
        "text"
    )


@command(
    required_option("--input", "a table with token_ids"), _RANKS_OPTION, OUTPUT_OPTION
)
def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode each list of token ids back to text."""
    vocabulary = byte_bpe.Vocabulary.load(spark, args.ranks)
    return byte_bpe.decode_tokens(spark.read.parquet(args.input), vocabulary).drop(
        "token_ids"
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected subcommand and write any DataFrame it returns as Parquet."""
    parser = ArgumentParser(
        prog="assayhouse.llm", description="Spark jobs that prepare a training corpus."
    )
    command.add_to(
        parser.add_subparsers(dest="command", metavar="command", required=True)
    )
    args = parser.parse_args(argv)
    result = args.run(spark or build_session(f"assayhouse {args.command}"), args)
    if result is not None:
        result.write.parquet(args.output)
