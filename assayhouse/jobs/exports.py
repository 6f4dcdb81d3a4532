"""CSV exports of the result tables. Each job reads its export back and returns it."""

from pyspark.sql import DataFrame

from assayhouse.operators.reports import boards
from assayhouse.session import materialize
from assayhouse.sources import exports, wide_csv


def export_results(runs: DataFrame, results: DataFrame, folder: str) -> DataFrame:
    """Write evaluated runs as a wide CSV with one column per metric; return the export in long format."""
    metric_values = materialize(boards.get_run_metric_values(runs, results))
    wide_csv.write_wide_csv(metric_values, folder)
    return wide_csv.read_wide_csv(runs.sparkSession, folder, metric_values.schema)


def export_security_scoreboard(
    runs: DataFrame, results: DataFrame, folder: str
) -> DataFrame:
    """Write the category scores and overall score of every completed audit."""
    scoreboard = boards.build_security_scoreboard(runs, results)
    exports.write_csv(scoreboard, folder)
    return exports.read_csv(runs.sparkSession, folder, scoreboard.schema)
