"""End-to-end test of the corpus CLI, where each command reads the previous command's output."""

import os
import shlex

from assayhouse.llm.cli import main
from assayhouse.llm.queries import RANK_FILE
from assayhouse.session import create_literal_df
from tests.llm.support import random_text
from tests.support import values


def test_pages_round_trip_through_warc_decontamination_and_tokenization(
    spark, tmp_path
):
    def run_command(command: str, source: str, output: str) -> str:
        main(
            shlex.split(
                f"{command} --input {tmp_path}/{source} --output {tmp_path}/{output}"
            ),
            spark,
        )
        return f"{tmp_path}/{output}"

    pages = [(i, "http://example.org", random_text(i // 2, 40)) for i in range(4)]
    create_literal_df(
        spark, pages, "page_id long, url string, html string"
    ).write.parquet(f"{tmp_path}/pages")
    create_literal_df(
        spark, [(1, random_text(1, 12))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/items")
    run_command("write-warc", "pages", "crawl")
    records_df = spark.read.parquet(run_command("read-warc", "crawl", "records"))
    records_df.selectExpr("page_id AS doc_id", "string(payload) AS text").write.parquet(
        f"{tmp_path}/docs"
    )
    run_command(f"decontaminate --benchmark {tmp_path}/items", "docs", "clean")
    ranks_option = f"--ranks {os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    run_command(f"encode {ranks_option}", "clean", "tokens")
    decoded_df = spark.read.parquet(
        run_command(f"decode {ranks_option}", "tokens", "texts")
    )
    assert values(decoded_df) == [(0, random_text(0, 40)), (1, random_text(0, 40))]
