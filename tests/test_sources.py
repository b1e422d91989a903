import json
import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error

from basketloom.jobs.word_count import count_words
from basketloom.sources import files, schemas
from basketloom.sources.merge_table import MergeTable, sum_by_keys
from basketloom.sources.scratch import materialize, shared_root
from basketloom.sources.streams import LineSource, MessageSource, from_kafka_columns
from basketloom.sources.tables import overwrite_table, read_table, table_path
from basketloom.sources.text_files import read_count_lines, write_count_lines
from basketloom.streaming.windows import batch_start
from tests.support import at, make_dataframe, collect_sorted_rows

COUNTS_SCHEMA = "word string, cnt bigint"


def test_read_table_casts_string_columns_and_reports_failed_casts(spark, capsys):
    schema = "User_Id string, item_id string, rating string, other string"
    make_dataframe(
        spark, [("1", "x", "4.5", "extra"), ("2", None, "4,5", None)], schema
    ).createTempView("text_ratings")
    assert collect_sorted_rows(
        read_table(spark, "text_ratings", schemas.RATINGS, ["user_id", "rating"])
    ) == [(1, 4.5), (2, None)]
    assert "1 values of rating in text_ratings" in capsys.readouterr().out
    string_ids_df = read_table(spark, "text_ratings", schemas.RATINGS, text_ids=True)
    assert collect_sorted_rows(string_ids_df) == [
        ("1", "x", 4.5, None),
        ("2", None, None, None),
    ]
    with pytest.raises(ValueError, match="1 values of item_id"):
        read_table(spark, "text_ratings", schemas.RATINGS)


def test_read_table_raises_on_missing_columns(spark, empty_dir):
    with pytest.raises(
        ValueError, match="lacks the columns .'add_to_cart_order', 'reordered'."
    ):
        read_table(spark, table_path(empty_dir, "trains"), schemas.PRIORS)


@pytest.mark.parametrize("in_warehouse", [True, False])
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, in_warehouse):
    name = f"default.rebuilt_{in_warehouse}"
    location = None if in_warehouse else str(tmp_path)
    overwrite_table(spark.range(1), name, location)
    with pytest.raises(Exception, match="lost executor"):
        overwrite_table(
            spark.range(1).select(
                raise_error("lost executor").cast("long").alias("id")
            ),
            name,
            location,
        )
    assert collect_sorted_rows(spark.table(name)) == [(0,)]
    assert collect_sorted_rows(
        overwrite_table(
            spark.table(name).select((col("id") + 1).alias("id")), name, location
        )
    ) == [(1,)]
    assert collect_sorted_rows(
        overwrite_table(spark.table(name).withColumn("more", lit("x")), name, location)
    ) == [(1, "x")]
    assert len(spark.catalog.listTables(pattern=f"rebuilt_{in_warehouse}*")) == 1


def test_count_lines_round_trip_special_characters(spark, tmp_path):
    words = [
        "",
        ",",
        "a,1)",
        "(",
        '"q"',
        "two\nlines\r",
        "\\n",
        "\ufdd0n",
        "\ufdd0\n",
        "𠀀",
        " ",
    ]
    counts = [(word, 10**index) for index, word in enumerate(words)]
    write_count_lines(
        make_dataframe(spark, counts, COUNTS_SCHEMA), str(tmp_path / "counts")
    )
    assert collect_sorted_rows(
        read_count_lines(spark, str(tmp_path / "counts"))
    ) == collect_sorted_rows(counts)


def test_word_count_writes_lines_without_overwriting_existing_output(spark, tmp_path):
    input_path = tmp_path / "text.txt"
    output_path = str(tmp_path / "counts")
    input_path.write_text("a  A\ta \n\n \n b,\n")
    count_words(spark, str(input_path), output_path)
    input_path.write_text("other")
    with pytest.raises(AnalysisException, match="already exists"):
        count_words(spark, str(input_path), output_path)
    assert collect_sorted_rows(spark.read.text(output_path)) == [
        ("(,2)",),
        ("(A,1)",),
        ("(a,2)",),
        ("(b,,1)",),
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_publish_atomically_does_not_overwrite_existing_output(spark, tmp_path):
    for num_rows in (1, 2):
        files.publish_atomically(
            spark, str(tmp_path / "out"), spark.range(num_rows).write.parquet
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def make_counter_table(spark, folder):
    return MergeTable(spark, str(folder), COUNTS_SCHEMA, sum_by_keys(["word"]))


def test_merge_table_compacts_batches_and_skips_replays(spark, tmp_path):
    for batch_id in range(18):
        for _ in range(2):
            make_counter_table(spark, tmp_path).merge(
                make_dataframe(
                    spark, [("all", 1), (f"w{batch_id % 2}", 1)], COUNTS_SCHEMA
                ),
                batch_id,
            )
    table = make_counter_table(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == [("all", 18), ("w0", 9), ("w1", 9)]
    assert collect_sorted_rows(
        table.read(
            before_batch=15, keys=make_dataframe(spark, [("all",)], "word string")
        )
    ) == [("all", 15)]
    assert len({os.path.dirname(path) for path in table.read().inputFiles()}) == 4
    assert len(table.obsolete_folders()) == 14
    with pytest.raises(ValueError, match="another checkpoint"):
        table.merge(make_dataframe(spark, [], COUNTS_SCHEMA), 0)


def test_retention_bounds_directory_count_across_many_merges(spark, tmp_path):
    batch_df = make_dataframe(spark, [("all", 1)], COUNTS_SCHEMA).coalesce(1)
    make_counter_table(spark, tmp_path).merge(batch_df)
    (preexisting_dir,) = tmp_path.iterdir()
    table = MergeTable(
        spark, str(tmp_path), COUNTS_SCHEMA, sum_by_keys(["word"]), retained_batches=1
    )
    max_dir_count = 0
    for batch_id in range(1, 70):
        table.merge(batch_df)
        max_dir_count = max(max_dir_count, len(os.listdir(tmp_path)))
        if batch_id == 63:
            assert collect_sorted_rows(
                make_counter_table(spark, tmp_path).read(before_batch=63)
            ) == [("all", 63)]
    assert collect_sorted_rows(make_counter_table(spark, tmp_path).read()) == [
        ("all", 70)
    ]
    assert (max_dir_count, len(os.listdir(tmp_path))) == (16, 8)
    assert table.obsolete_folders() == [str(preexisting_dir)]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    make_counter_table(spark, tmp_path).merge(
        make_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
    )
    failing_df = spark.range(1).select(
        lit("a").alias("word"), raise_error("lost executor").cast("long").alias("cnt")
    )
    with pytest.raises(Exception, match="lost executor"):
        make_counter_table(spark, tmp_path).merge(failing_df)
    assert collect_sorted_rows(make_counter_table(spark, tmp_path).read()) == [("a", 1)]
    make_counter_table(spark, tmp_path).merge(
        make_dataframe(spark, [("a", 2)], COUNTS_SCHEMA)
    )
    assert collect_sorted_rows(make_counter_table(spark, tmp_path).read()) == [("a", 3)]


def test_socket_source_matches_text_lines_schema(spark):
    stream_df = LineSource("socket://feed.invalid:9999").stream(spark)
    assert (
        stream_df.isStreaming
        and stream_df.schema.simpleString() == schemas.TEXT_LINES.simpleString()
    )


def test_kafka_options_include_topics_group_and_starting_offsets(spark):
    offsets_df = make_dataframe(
        spark,
        [("orders", 3, 2**40)],
        "topic string, msg_partition bigint, start_offset bigint",
    )
    source = MessageSource(
        "kafka://a.invalid:9092,b.invalid:9092",
        ["orders", "app"],
        "group1",
        max_offsets=500,
    )
    options = source.seek(offsets_df).kafka_options(spark)
    assert options["kafka.bootstrap.servers"] == "a.invalid:9092,b.invalid:9092"
    assert (options["subscribe"], options["groupIdPrefix"]) == ("orders,app", "group1")
    assert options["maxOffsetsPerTrigger"] == "500"
    assert json.loads(options["startingOffsets"]) == {"orders": {"3": 2**40}}


def test_kafka_records_are_mapped_to_order_messages_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = [
        (None, "é".encode(), "orders", 3, 7, at(0)),
        (None, None, "orders", 3, 8, at(11)),
    ]
    messages_df = from_kafka_columns(make_dataframe(spark, records, schema))
    assert messages_df.schema.simpleString() == schemas.ORDER_MESSAGES.simpleString()
    assert collect_sorted_rows(messages_df)[0] == (
        "orders",
        3,
        7,
        None,
        "é",
        at(0),
        at(0),
    )
    assert collect_sorted_rows(messages_df.select(batch_start())) == [
        (at(0),),
        (at(10),),
    ]
