import pytest

from basketloom import cli
from basketloom.plans import baskets_sql, streams_sql
from basketloom.sources.tables import table_path
from tests.support import assert_matches_sql


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


@pytest.mark.parametrize("job", [[], *[[name] for name in cli.JOBS]], ids=str)
def test_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*job, "--help"])
    assert exc_info.value.code == 0 and "usage: basketloom" in capsys.readouterr().out


def test_options_are_passed_to_batch_job(spark, odd_dir, tmp_path):
    ratings_path = table_path(odd_dir, "ratings")
    output_path = str(tmp_path / "lists")
    run(
        spark,
        "recommend",
        "--ratings",
        ratings_path,
        "--list-length",
        2,
        "--strategy",
        "max",
        "--save",
        output_path,
    )
    assert spark.read.parquet(output_path).agg({"item_rank": "max"}).first()[0] == 2


def test_multi_output_job_saves_results_to_subdirectories(spark, odd_dir, tmp_path):
    orders_path = table_path(odd_dir, "basket_orders")
    priors_path = table_path(odd_dir, "priors")
    run(
        spark,
        "basket-features",
        "--orders",
        orders_path,
        "--priors",
        priors_path,
        "--save",
        tmp_path,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "products")),
        baskets_sql.PRODUCT_FEATURES,
        odd_dir,
    )


def test_drain_option_processes_all_available_messages(spark, odd_dir, tmp_path):
    source_args = [
        "--source",
        table_path(odd_dir, "order_messages"),
        "--topics",
        "orders",
        "app",
        "--group-id",
        "group1",
    ]
    path_args = [
        "--output",
        tmp_path / "ledger",
        "--checkpoint",
        tmp_path / "checkpoint",
        "--save",
        tmp_path / "copy",
    ]
    run(spark, "stream-ledger", *source_args, *path_args, "--drain")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "copy")),
        streams_sql.STREAM_OFFSET_LEDGER,
        odd_dir,
    )


def test_streams_default_to_five_second_trigger_interval():
    options = cli.build_parser().parse_args(
        ["stream-ingest", "--source", "a/b", "--table", "t", "--checkpoint", "c/d"]
    )
    assert options.interval == "5 seconds"


def test_named_query_prints_results(spark, odd_dir, capsys):
    run(spark, "query", "--name", "user_norms", "--data-dir", odd_dir)
    assert "sqrt_rating" in capsys.readouterr().out
