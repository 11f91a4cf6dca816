import pytest

from feedlake.cli import main
from feedlake.streaming.alerts import read_alerts


@pytest.fixture
def feedlake(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_report_command_runs_named_report_and_rejects_unknown_name(
    spark, feedlake, data_root, output, capsys
):
    feedlake(
        "report", "chart_top_by_artist", f"{data_root}/sf0.001", "--output", output
    )
    assert spark.read.parquet(output).count() == 20
    with pytest.raises(SystemExit):
        feedlake("report", "unheard_of", "anywhere")
    assert "station_freshness: Flag stations" in capsys.readouterr().err
