"""Streaming results must be unaffected by splitting input across files, restarts and crash recovery."""

import json
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from basketloom.jobs.classification import train_classifier
from basketloom.plans import streams, streams_sql
from basketloom.sources import schemas
from basketloom.sources.streams import LineSource, MessageSource
from basketloom.sources.tables import table_path
from basketloom.sources.text_files import read_count_lines
from basketloom.streaming import ingest, lines, order_counts, windows
from basketloom.streaming.runner import run_batches
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    run_checks_concurrently,
    read_table_rows,
)


class FileStreamHarness:
    """Write input files to a streaming source directory and hold the paths and options of the job under test."""

    def __init__(self, folder, table):
        self.table, self.delivered = table, 0
        self.source, self.output, self.checkpoint, self.store = [
            str(folder / name) for name in ("source", "output", "checkpoint", "store")
        ]
        self.lines = LineSource(self.source, max_files=1)
        self.messages = MessageSource(self.source, group_id="group1", max_files=1)
        self.drain = {"checkpoint": self.checkpoint, "interval": None}
        os.makedirs(self.source)

    def deliver(self, *batches):
        for rows in batches:
            self.delivered += 1
            path = f"{self.source}/{self.delivered}.parquet"
            pq.write_table(make_arrow_table(rows, schemas.BY_TABLE[self.table]), path)
            os.utime(path, (self.delivered, self.delivered))

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between writing and committing a micro-batch."""
        for filename in (f"{self.delivered - 1}", f".{self.delivered - 1}.crc"):
            os.remove(f"{self.checkpoint}/commits/{filename}")

    def run_with_a_crash(self, rows, run_job):
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size], rows[batch_size : 2 * batch_size])
        run_job()
        self.forget_last_commit()
        self.deliver(rows[2 * batch_size :])
        return run_job()


def get_shuffled_rows(folder, table):
    rows = read_table_rows(folder, table)
    random.Random(1).shuffle(rows)
    return rows


def make_message(offset, second, value):
    return (
        "orders",
        0,
        offset,
        None,
        value if isinstance(value, str) else json.dumps(value),
        None,
        at(second),
    )


def test_line_classification_recovers_from_crash(spark, odd_dir, tmp_path):
    harness = FileStreamHarness(tmp_path, "text_lines")
    model_path = str(tmp_path / "model")
    train_classifier(spark, table_path(odd_dir, "news_labeled"), model_path)
    result = harness.run_with_a_crash(
        get_shuffled_rows(odd_dir, harness.table),
        lambda: lines.classify_lines(
            spark, harness.lines, model_path, harness.output, **harness.drain
        ),
    )
    assert_matches_sql(result, streams_sql.STREAM_CLASSIFY_LINES, odd_dir)


def test_ingestion_appends_by_column_name_and_recovers_from_crash(
    spark, odd_dir, tmp_path
):
    spark.sql(
        "CREATE TABLE reordered (is_corrupt boolean, user_id string, order_id string) USING parquet"
    )

    def check_ingestion(table):
        harness = FileStreamHarness(tmp_path / table, "order_messages")
        result = harness.run_with_a_crash(
            get_shuffled_rows(odd_dir, harness.table),
            lambda: ingest.ingest_orders(
                spark, harness.messages, table, **harness.drain
            ),
        )
        projected = result.select("order_id", "user_id", "is_corrupt")
        assert_matches_sql(projected, streams_sql.STREAM_INGEST_ORDERS, odd_dir)

    run_checks_concurrently(
        check_ingestion,
        {"new table": ("created_on_first_use",), "existing table": ("reordered",)},
    )


def test_external_table_ingestion_recovers_from_catalog_loss(spark, odd_dir, tmp_path):
    harness = FileStreamHarness(tmp_path, "order_messages")

    def run_job():
        spark.sql("DROP TABLE IF EXISTS outside")
        return ingest.ingest_orders(
            spark,
            harness.messages,
            "outside",
            folder=os.path.relpath(harness.output),
            **harness.drain,
        )

    result = harness.run_with_a_crash(
        get_shuffled_rows(odd_dir, harness.table), run_job
    )
    assert_matches_sql(result, streams_sql.STREAM_INGEST_ORDERS, odd_dir)


def test_strict_ingestion_recovers_from_crash_and_catalog_loss(
    spark, odd_dir, tmp_path
):
    harness = FileStreamHarness(tmp_path, "order_messages")
    relative_folder = os.path.relpath(harness.output)

    def run_job(**options):
        spark.sql("DROP TABLE IF EXISTS strict")
        return ingest.ingest_orders_strictly(
            spark,
            harness.messages,
            "strict",
            relative_folder,
            **harness.drain,
            **options,
        )

    harness.run_with_a_crash(read_table_rows(odd_dir, harness.table), run_job)
    assert_matches_sql(
        run_job(log_is_complete=True), streams_sql.STREAM_INGEST_ORDERS_STRICT, odd_dir
    )
    assert_matches_sql(
        run_job(log_is_complete=True), streams_sql.STREAM_INGEST_ORDERS_STRICT, odd_dir
    )


def test_strict_ingestion_buffers_batch_until_complete(spark, tmp_path, capsys):
    harness = FileStreamHarness(tmp_path, "order_messages")

    def ingest_and_collect_ids():
        table = ingest.ingest_orders_strictly(
            spark, harness.messages, "held", harness.output, **harness.drain
        )
        return collect_sorted_rows(table.select("order_id"))

    harness.deliver(
        [make_message(1, 0, {"order_id": 1}), make_message(2, 2, {"order_id": 2})]
    )
    assert ingest_and_collect_ids() == [("1",)]
    # The truncated message is synthetic test data.
    harness.deliver(
        [
            make_message(3, 3, '{"order_id": 3'),
            make_message(4, 4, {"order_id": 4}),
            make_message(5, 6, {"order_id": 5}),
        ]
    )
    assert ingest_and_collect_ids() == [("1",), ("4",)]
    assert "orders/0/3" in capsys.readouterr().out

    late_message = make_message(6, 1, {"order_id": 6})
    harness.deliver(
        [
            late_message,
            make_message(7, 6, {"order_id": 7}),
            make_message(8, 8, {"order_id": 8}),
        ]
    )
    ingest_and_collect_ids()
    harness.forget_last_commit()
    assert ingest_and_collect_ids() == [("1",), ("4",), ("5",), ("7",)]
    assert collect_sorted_rows(ingest.late_messages(spark, harness.output).read()) == [
        late_message
    ]
    assert "orders/0/6" in capsys.readouterr().out


def test_strict_ingestion_of_complete_log_is_independent_of_file_order(
    spark, odd_dir, tmp_path
):
    harness = FileStreamHarness(tmp_path, "order_messages")
    rows = get_shuffled_rows(odd_dir, "order_messages")
    harness.deliver(*[rows[start::3] for start in range(3)])
    options = {**harness.drain, "log_is_complete": True}
    table = ingest.ingest_orders_strictly(
        spark, harness.messages, "mixed", harness.output, **options
    )
    assert_matches_sql(table, streams_sql.STREAM_INGEST_ORDERS_STRICT, odd_dir)


def test_live_strict_ingestion_continues_after_late_message_and_evicts_flushed_messages(
    spark, tmp_path, monkeypatch
):
    # Run the job in live mode, but stop the stream once the available files are processed.
    monkeypatch.setattr(
        ingest, "run_batches", lambda *args: run_batches(*args[:-1], None)
    )
    harness = FileStreamHarness(tmp_path, "order_messages")
    seconds = [0, 2, 1, 4, 6, 8, 10, 12]
    harness.deliver(
        *[
            [make_message(offset, second, {"order_id": second})]
            for offset, second in enumerate(seconds)
        ]
    )
    table = ingest.ingest_orders_strictly(
        spark, harness.messages, "live", harness.output, harness.checkpoint
    )
    assert sorted(int(row.order_id) for row in table.collect()) == [0, 2, 4, 6, 8, 10]
    assert ingest.late_messages(spark, harness.output).read().first().msg_offset == 2
    (compacted_path,) = (tmp_path / "checkpoint/waiting").glob("batches_0_7_*")
    assert spark.read.parquet(str(compacted_path)).count() == 2


def test_offsets_are_monotonic_when_files_arrive_out_of_order(spark, odd_dir, tmp_path):
    harness = FileStreamHarness(tmp_path, "order_messages")

    def run_job(suffix=""):
        folders = harness.store, harness.output + suffix, harness.checkpoint + suffix
        return order_counts.resumed_weekday_counts(
            spark, harness.messages, *folders, None, reset="earliest"
        )

    harness.deliver(
        *[get_shuffled_rows(odd_dir, harness.table)[start::3] for start in range(3)]
    )
    run_job()
    harness.forget_last_commit()
    assert_matches_sql(run_job(), streams_sql.STREAM_WEEKDAY_COUNTS, odd_dir)
    end_offsets_sql = "SELECT topic, msg_partition, max(msg_offset) + 1 FROM order_messages GROUP BY 1, 2"
    stored_offsets = order_counts.offset_store(spark, harness.store).read()
    assert collect_sorted_rows(
        stored_offsets.select("topic", "msg_partition", "next_offset")
    ) == collect_sorted_rows(run_sql(end_offsets_sql, odd_dir))
    assert run_job("_again").count() == 0


def test_records_offset_range_for_every_partition(spark, tmp_path):
    harness = FileStreamHarness(tmp_path, "order_messages")
    harness.deliver(
        [
            ("orders", partition, *make_message(5, 0, {})[2:])
            for partition in range(1_500)
        ]
    )
    order_counts.resumed_weekday_counts(
        spark,
        harness.messages,
        harness.store,
        harness.output,
        reset="earliest",
        **harness.drain,
    )
    offset_ranges = order_counts.consumed_ranges(spark, harness.output).read()
    assert collect_sorted_rows(offset_ranges) == collect_sorted_rows(
        [(0, "orders", partition, 5, 6, 1) for partition in range(1_500)]
    )


def test_resumed_consumer_group_commits_processed_offsets(
    spark, odd_dir, tmp_path, capsys
):
    source = MessageSource(table_path(odd_dir, "order_messages"), group_id="group1")
    store_path = str(tmp_path / "store")
    commits_path = table_path(odd_dir, "offset_commits")

    def run_job(run_name):
        output = str(tmp_path / run_name / "output")
        checkpoint = str(tmp_path / run_name / "checkpoint")
        return order_counts.resumed_weekday_counts(
            spark, source, store_path, output, checkpoint, None, commits_path
        )

    run_job("first")
    assert "stored offsets lie outside the log" in capsys.readouterr().out
    for filename in ("0", ".0.crc"):
        os.remove(tmp_path / "first/checkpoint/commits" / filename)
    assert_matches_sql(
        run_job("first"), streams_sql.STREAM_WEEKDAY_COUNTS_RESUMED, odd_dir
    )

    end_offsets_sql = "SELECT topic, msg_partition, max(msg_offset) + 1 FROM order_messages GROUP BY 1, 2"
    stored_offsets = order_counts.offset_store(spark, store_path).read()
    assert collect_sorted_rows(
        stored_offsets.select("topic", "msg_partition", "next_offset")
    ) == collect_sorted_rows(run_sql(end_offsets_sql, odd_dir))
    assert run_job("with a new checkpoint").count() == 0


def test_resumed_consumer_group_reads_new_messages_from_reset_and_new_partitions(
    spark, tmp_path
):
    harness = FileStreamHarness(tmp_path, "order_messages")

    def run_and_collect_weekdays():
        counts = order_counts.resumed_weekday_counts(
            spark, harness.messages, harness.store, harness.output, **harness.drain
        )
        return collect_sorted_rows(counts.select("order_dow"))

    harness.deliver([make_message(1, 0, {"order_dow": 1})])
    assert run_and_collect_weekdays() == []
    harness.deliver(
        [
            make_message(2, 2, {"order_dow": 2}),
            ("orders", 1, *make_message(0, 2, {"order_dow": 3})[2:]),
        ]
    )
    assert run_and_collect_weekdays() == [("2",), ("3",)]


def test_offset_tracking_requires_group_id(spark, tmp_path):
    harness = FileStreamHarness(tmp_path, "order_messages")
    with pytest.raises(ValueError, match="group id"):
        order_counts.offset_ledger(
            spark, MessageSource(harness.source), harness.output, **harness.drain
        )
    with pytest.raises(ValueError, match="group id"):
        order_counts.resumed_weekday_counts(
            spark,
            MessageSource(harness.source),
            harness.store,
            harness.output,
            **harness.drain,
        )


def test_counts_only_subscribed_topics_and_reports_skipped_messages(
    spark, tmp_path, capsys
):
    harness = FileStreamHarness(tmp_path, "order_messages")
    harness.deliver(
        [
            make_message(1, 0, {"order_dow": 1}),
            make_message(2, 0, ""),
            ("app", *make_message(3, 0, {"order_dow": 2})[1:]),
        ]
    )
    counts = order_counts.weekday_counts(
        spark,
        MessageSource(harness.source, ["orders"]),
        harness.output,
        **harness.drain,
    )
    assert collect_sorted_rows(counts) == [(at(0), "1", 1)]
    assert "1 corrupt messages skipped" in capsys.readouterr().out


def test_text_file_stream_writes_full_snapshot_per_micro_batch(spark, tmp_path):
    harness = FileStreamHarness(tmp_path, "text_lines")
    for batch_id, text in enumerate(["a b a\n", "b c\n"]):
        (tmp_path / "source" / f"{batch_id}.txt").write_text(text)
        lines.running_word_count(
            spark, LineSource(harness.source, "text"), harness.output, **harness.drain
        )
    assert collect_sorted_rows(read_count_lines(spark, f"{harness.output}-0")) == [
        ("a", 2),
        ("b", 1),
    ]
    assert collect_sorted_rows(spark.read.text(f"{harness.output}-1")) == [
        ("(a,2)",),
        ("(b,2)",),
        ("(c,1)",),
    ]


@pytest.mark.parametrize("job", [lines.running_word_count, lines.batch_word_counts])
def test_empty_words_can_be_dropped(job, spark, tmp_path):
    harness = FileStreamHarness(tmp_path, "text_lines")
    harness.deliver([(at(0), " a  a "), (at(1), "")])
    counts = job(spark, harness.lines, harness.output, drop_empty=True, **harness.drain)
    assert collect_sorted_rows(counts.select("word", "cnt")) == [("a", 2)]


def assert_frequent_words(report, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = {word: cnt for word, cnt, _ in report}
    assert {total_words for _, _, total_words in report} == {total}
    assert {
        word for word, cnt in exact_counts.items() if cnt >= 0.002 * total
    } <= approx_counts.keys()
    for word, cnt in approx_counts.items():
        assert (
            exact_counts[word] >= 0.001 * total
            and abs(cnt - exact_counts[word]) <= 0.0005 * total
        )


def test_frequent_word_counts_are_within_error_bounds(
    spark, data_dir, odd_dir, empty_dir
):
    def check_dataset(folder):
        exact_counts = dict(
            collect_sorted_rows(run_sql(streams_sql.STREAM_RUNNING_WORD_COUNT, folder))
        )
        assert_frequent_words(
            collect_sorted_rows(streams.stream_frequent_words_approx(spark, folder)),
            exact_counts,
        )

    run_checks_concurrently(
        check_dataset, {"ordinary": (data_dir,), "awkward": (odd_dir,)}
    )
    assert streams.stream_frequent_words_approx(spark, empty_dir).count() == 0


def test_finds_frequent_words_when_cardinality_exceeds_state_capacity(spark, tmp_path):
    harness = FileStreamHarness(tmp_path, "text_lines")
    texts = [f"once{i} twice{i // 2} common{i % 9}" for i in range(60_000)]
    texts += [
        f"edge{frequency}"
        for frequency in range(150, 450, 10)
        for _ in range(frequency)
    ]
    random.Random(3).shuffle(texts)
    report = harness.run_with_a_crash(
        [(at(0), text) for text in texts],
        lambda: lines.frequent_words(
            spark, harness.lines, harness.output, **harness.drain
        ),
    )
    assert_frequent_words(collect_sorted_rows(report), Counter(" ".join(texts).split()))
    assert (
        max(
            path.stat().st_size
            for path in (tmp_path / "checkpoint/state").rglob("*.delta")
        )
        < 400_000
    )


def test_windowed_counts_drop_only_rows_behind_watermark(spark, tmp_path):
    harness = FileStreamHarness(tmp_path, "text_lines")
    latest_counts = {}
    harness.deliver(
        [(at(1), "a"), (at(3), "a")], [(at(100), "b")], [(at(101), "b")], [(at(1), "a")]
    )
    counts = windows.watermarked_counts(
        harness.lines.stream(spark), "line_text", 4, "10 seconds"
    )

    def upsert_counts(batch_df, _):
        latest_counts.update(
            {
                (start, text): cnt
                for start, _, text, cnt in collect_sorted_rows(batch_df)
            }
        )

    run_batches(counts, upsert_counts, output_mode="update", **harness.drain)
    assert latest_counts == {
        (at(-2), "a"): 1,
        (at(0), "a"): 2,
        (at(2), "a"): 1,
        (at(98), "b"): 2,
        (at(100), "b"): 2,
    }


def test_watch_words_prints_each_window(spark, tmp_path, capsys):
    harness = FileStreamHarness(tmp_path, "text_lines")
    harness.deliver([(at(1), "hello")])
    lines.watch_words(spark, harness.lines, **harness.drain)
    assert capsys.readouterr().out.count("hello") == 5


def test_window_duration_must_be_multiple_of_slide_duration(spark):
    with pytest.raises(ValueError, match="whole number"):
        windows.sliding_counts(
            make_dataframe(spark, [], "batch_start timestamp, word string, cnt bigint"),
            "word",
            5,
        )
