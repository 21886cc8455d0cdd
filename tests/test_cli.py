import pytest

from tallyhouse import cli
from tallyhouse.schema import CUSTOMER_FEED, TRANSACTION_FEED
from tests.builders import column, delivered, store


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_copy_stream_load_undo_and_correct_end_to_end(run, empty_bank, tmp_path):
    store(tmp_path / "customers", CUSTOMER_FEED, [{"line_no": 1, "customer_id": 101}])
    store(tmp_path / "inbox", TRANSACTION_FEED, [delivered(1)])
    store(tmp_path / "later", TRANSACTION_FEED, [delivered(1, amount=-6), delivered(2)])
    warehouse_dir = tmp_path / "warehouse"

    run("copy", empty_bank, "--output", warehouse_dir)
    source_args = [
        "--customers",
        tmp_path / "customers",
        "--transactions",
        tmp_path / "inbox",
    ]
    assert "|added|1|" in run(
        "stream-warehouse", warehouse_dir, *source_args, "--folder", tmp_path / "job"
    )
    run(
        "load-feeds",
        warehouse_dir,
        "--transactions",
        tmp_path / "later",
        "--name",
        "mistake",
    )
    assert "|mistake|" in run("loads", warehouse_dir)
    run("undo", warehouse_dir, "mistake")
    run("correct", warehouse_dir, "--transactions", tmp_path / "later")
    assert "|2026-06-01|1|1|6.00|" in run(
        "sql", warehouse_dir, "SELECT * FROM v_monthly_trends"
    )
    with pytest.raises(FileExistsError):
        run("copy", empty_bank, "--output", warehouse_dir)


def test_query_rejects_unsupported_as_of_option(run, odd_bank):
    with pytest.raises(SystemExit, match="does not take as_of"):
        run("query", odd_bank, "monthly_trends", "--as-of", "2026-01-01")


def test_query_raises_when_tables_are_missing(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_transaction"):
        run("query", tmp_path / "mistyped", "monthly_trends")
