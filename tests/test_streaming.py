"""The streaming jobs end with the result of their SQL, however their input is cut and whenever they stop."""

from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foldwise.operators import curves
from foldwise.sources.store import StoredTable
from foldwise.streaming import jobs, jobs_sql
from tests.helpers import (
    NAN,
    add_rows,
    assert_matches_sql,
    read_job_output,
    collect_sorted_tuples,
)

# The job, the table that it follows, whether that table may repeat rows, and its option for fixed tables.
STREAMS = [
    (jobs.stream_ingest_mail, "file_lines", True, None),
    (jobs.stream_feature_moments, "mail_features", False, None),
    (jobs.stream_score_digits, "digit_scans", False, "model_dir"),
    (jobs.stream_hourly_accuracy, "prediction_log", True, "label_dir"),
    (jobs.stream_training_progress, "loss_log", True, None),
]


@pytest.mark.parametrize(("job", "table", "repeats", "option"), STREAMS)
def test_a_stream_survives_a_stop_within_a_batch(
    spark, small_dir, tmp_path, monkeypatch, job, table, repeats, option
):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/{table}.parquet").to_pylist()
    ]
    rows = [rows[place] for place in np.random.default_rng(0).permutation(len(rows))]
    inbox = add_rows(tmp_path / "inbox", table, rows[::3])

    def run():
        return job(
            spark,
            inbox,
            str(tmp_path),
            files_per_batch=1,
            **({option: small_dir} if option else {}),
        )

    run()
    add_rows(inbox, table, rows[1::3] + (rows[::6] if repeats else []))
    add_rows(inbox, table, [])
    add_rows(inbox, table, rows[2::3])

    write, written = StoredTable._write, []

    def stop_after_one_write(*arguments):
        written.append(arguments)
        if written[0] is arguments:
            write(*arguments)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "_write", stop_after_one_write)
        run()
    result = run()
    assert_matches_sql(result, getattr(jobs_sql, job.__name__.upper()), small_dir)

    def size(name):
        return read_job_output(spark, tmp_path, job.__name__, name).count()

    if job is jobs.stream_ingest_mail:
        assert collect_sorted_tuples(result.groupBy().sum("n_good", "n_bad")) == [
            (size("rows"), size("quarantine"))
        ]
    if job is jobs.stream_score_digits:
        assert size("predictions") + size("quarantine") == len(rows)


def test_a_restarted_fit_withdraws_its_best_loss(spark, tmp_path):
    def record(log_id, epoch, loss, hour):
        return (
            log_id,
            1,
            0,
            epoch,
            "validation",
            loss,
            datetime(2025, 3, 1, hour, tzinfo=UTC),
        )

    def progress_after(*records):
        inbox = add_rows(tmp_path / "inbox", "loss_log", records)
        return collect_sorted_tuples(
            jobs.stream_training_progress(spark, inbox, str(tmp_path))
        )[0][2:]

    assert progress_after(record(1, 0, 0.2, hour=2), record(2, 1, 0.5, hour=2)) == (
        2,
        1,
        0.5,
        0,
        0.2,
        1,
    )
    assert progress_after(record(3, 0, 0.9, hour=3), record(4, 1, 0.1, hour=1)) == (
        2,
        1,
        0.5,
        1,
        0.5,
        0,
    )
    assert progress_after(record(5, 0, NAN, hour=3), record(6, 1, None, hour=4)) == (
        2,
        1,
        None,
        None,
        None,
        None,
    )


def test_late_records_merge_only_their_own_fits(spark, tmp_path, monkeypatch):
    def record(candidate, epoch):
        return (
            10 * candidate + epoch,
            candidate,
            0,
            epoch,
            "validation",
            0.5,
            datetime(2025, 3, 1, tzinfo=UTC),
        )

    inbox = add_rows(
        tmp_path / "inbox",
        "loss_log",
        [record(candidate, 0) for candidate in range(50)],
    )
    jobs.stream_training_progress(spark, inbox, str(tmp_path))
    add_rows(inbox, "loss_log", [record(0, 1), record(49, 1)])
    merged, merge = set(), curves.latest_losses

    def watched(rows):
        merged.update(collect_sorted_tuples(rows, "candidate_id", "epoch"))
        return merge(rows)

    monkeypatch.setattr(curves, "latest_losses", watched)
    assert (
        jobs.stream_training_progress(spark, inbox, str(tmp_path))
        .filter("n_epochs = 2")
        .count()
        == 2
    )
    assert merged == {(0, 0), (0, 1), (49, 0), (49, 1)}
