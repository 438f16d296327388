"""Test that streaming results are independent of batching, arrival order and restarts."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from bunkhouse.catalog import JOBS, sql_definition
from bunkhouse.cli import main
from bunkhouse.model.feeds import EVENT_FEED, MASTER_FEED
from bunkhouse.sources.releases import Area
from bunkhouse.sources.tables import open_tables
from bunkhouse.streaming import alerts, payments, requests, rooms, routing
from bunkhouse.streaming.inbox import Stream
from tests.rows import maintenance_request
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    read_tables,
    to_records,
    to_sorted_tuples,
    write_rows,
)

# Archive job name -> (streaming job, whether it reads the store, output table).
STREAMS = {
    "stream_upsert_payments": (payments.upsert_payments, True, payments.LIVE_PAYMENTS),
    "stream_drop_resent_lines": (
        requests.drop_resent_lines,
        False,
        requests.REQUEST_STATES,
    ),
    "stream_maintenance_by_week": (
        requests.total_by_week,
        True,
        requests.WEEKLY_TOTALS,
    ),
    "stream_request_status_changes": (
        requests.track_status_changes,
        False,
        requests.STATUS_CHANGES,
    ),
    "stream_requests_during_stays": (
        alerts.match_requests_to_stays,
        False,
        alerts.MATCHES,
    ),
    "stream_fault_bursts": (alerts.detect_bursts, False, alerts.BURSTS),
}


@pytest.fixture
def stream(spark, tmp_path) -> Stream:
    return Stream(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))


@pytest.fixture
def arrive(tmp_path):
    file_numbers = iter(range(100))
    return lambda lines, feed=EVENT_FEED: write_rows(
        tmp_path / "inbox" / f"{next(file_numbers)}.parquet", feed, lines
    )


def fail_once(monkeypatch, job, stream: Stream, after_publishing: bool) -> None:
    """Run a job with a failure injected just before or after publishing, so Spark replays the micro-batch."""
    publish = Area.publish

    def failing_publish(*args):
        if after_publishing:
            publish(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Area, "publish", failing_publish)
        job(stream).awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_independent_of_batching_and_failures(
    spark, awkward_dir, stream, arrive, monkeypatch, name
):
    monkeypatch.setattr("bunkhouse.sources.buckets.ROWS_PER_BUCKET", 8)
    job, reads_store, table = STREAMS[name]
    if reads_store:
        job = partial(job, store=open_tables(spark, awkward_dir))
    requires_ordering = name == "stream_request_status_changes"
    lines = sorted(
        read_tables(awkward_dir)["event_feed"],
        key=lambda line: line["line_id"],
        reverse=not requires_ordering,
    )

    arrive(lines[:40])
    job(stream).awaitTermination()
    arrive(lines[40:400])
    fail_once(monkeypatch, job, stream, after_publishing=False)
    fail_once(monkeypatch, job, stream, after_publishing=True)
    arrive(lines[400:] if requires_ordering else lines[300:])
    job(stream).awaitTermination()
    assert_matches_sql(stream.area.read(table), sql_definition(JOBS[name]), awkward_dir)


def test_every_line_is_routed_once_and_unchanged(awkward_dir, stream, arrive):
    lines = read_tables(awkward_dir)["event_feed"]
    for batch in (lines[::2], [], lines[1::2]):
        arrive(batch)
        routing.route_events(stream).awaitTermination()
    assert_same_rows(to_records(routing.read_routed_lines(stream).drop("route")), lines)


def test_room_history_handles_partial_late_and_duplicate_deliveries(
    awkward_dir, stream, arrive, monkeypatch
):
    monkeypatch.setattr("bunkhouse.sources.buckets.ROWS_PER_BUCKET", 8)
    lines = [
        line
        for line in read_tables(awkward_dir)["master_feed"]
        if line["row_type"] == "room"
    ]
    for batch in (lines[2::2], lines[1::2], lines[:1], lines):
        arrive(batch, MASTER_FEED)
        rooms.keep_room_history(stream).awaitTermination()
    assert_matches_sql(
        stream.area.read(rooms.ROOM_HISTORY),
        sql_definition(rooms.stream_room_history),
        awkward_dir,
    )


def test_late_request_merges_two_bursts_in_running_query(spark, stream, arrive):
    def process_requests(*days: int) -> list[tuple]:
        arrive(
            [maintenance_request(day, request_date=date(2026, 1, day)) for day in days]
        )
        query.processAllAvailable()
        return [
            (start.day, end.day, count)
            for _, start, end, count in to_sorted_tuples(
                stream.area.read(alerts.BURSTS)
            )
        ]

    arrive([])
    query = alerts.detect_bursts(
        Stream(spark, stream.inbox, stream.output_dir, interval="100 milliseconds")
    )
    try:
        assert process_requests(1, 8, 16, 17, 31) == [(1, 8, 2), (16, 17, 2)]
        assert process_requests(12, 17) == [(1, 17, 5)]
    finally:
        query.stop()


def test_stream_runs_from_the_command_line(awkward_dir, stream, arrive):
    arrive(read_tables(awkward_dir)["event_feed"])
    command = ["stream", "total_by_week", stream.inbox, stream.output_dir]
    with pytest.raises(SystemExit, match="--store"):
        main(command)
    assert main([*command, "--store", awkward_dir]) == 0
    expected = sql_definition(requests.stream_maintenance_by_week)
    assert_matches_sql(stream.area.read(requests.WEEKLY_TOTALS), expected, awkward_dir)
    assert stream.area.unused_folders(keep=1) == []
