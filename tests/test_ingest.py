"""Tests for text and binary file ingestion. All malformed lines and files here are synthetic."""

import gzip
import struct
from datetime import UTC, datetime

import numpy as np

from foldwise import session
from foldwise.plans import ingest, ingest_sql
from foldwise.sources import delimited
from tests.helpers import (
    INF,
    NAN,
    add_rows,
    assert_matches_sql,
    read_job_output,
    collect_sorted_tuples,
)

NOW = datetime(2025, 3, 1, tzinfo=UTC)


def make_file_lines(file_id, data_set, lines, start_line_no=0):
    return [
        (file_id, line_no, data_set, line, NOW)
        for line_no, line in enumerate(lines, start_line_no)
    ]


def encode_idx_images(pixels):
    return (
        struct.pack(">4i", 2051, len(pixels), 28, 28)
        + pixels.astype(np.uint8).tobytes()
    )


def encode_idx_labels(labels):
    return struct.pack(">2i", 2049, len(labels)) + bytes(labels)


def test_digit_ingest_deduplicates_and_quarantines_invalid_lines(spark, tmp_path):
    pixels = " 0.5" * 256
    lines = [
        f"3.0000{pixels} \r",
        f"3.5{pixels}",
        f"10{pixels}",
        f"1{pixels} 1",
        f"4d{pixels}",
        " \r",
        None,
    ]
    data_dir = add_rows(
        tmp_path / "in",
        "file_lines",
        2 * make_file_lines(1, "digits", lines) + make_file_lines(2, "Digits", lines),
    )
    assert collect_sorted_tuples(
        ingest.ingest_digit_files(spark, data_dir, str(tmp_path))
    ) == [(1, 0, 3, [0.5] * 256)]

    add_rows(
        data_dir, "file_lines", make_file_lines(1, "digits", [*lines, f"-0{pixels}"])
    )
    loaded_df = ingest.ingest_digit_files(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(loaded_df, "line_no", "digit") == [(0, 3), (7, 0)]
    assert collect_sorted_tuples(
        read_job_output(spark, tmp_path, "ingest_digit_files", "quarantine"),
        "line_no",
        "reason",
    ) == [
        (1, "bad_label"),
        (2, "bad_label"),
        (3, "wrong_field_count"),
        (4, "not_a_number"),
    ]
    assert collect_sorted_tuples(
        read_job_output(spark, tmp_path, "ingest_digit_files", "shape")
    ) == [(2, 4, 257)]


def test_regression_ingest_and_schema_inference(spark, tmp_path):
    header = "\ufeffa\tb\tc\td\te\tf"
    airfoil = [
        header,
        "1\t2.\t3\t4\t5\t-6 \r",
        "1\t2\tNA\t\tx\t6",
        "1\t2\t3",
        "1\t 2\t3\t4\t5\t6",
    ]
    fires = ["1,2,3,4,5,6,7,8,9,10,11,12,13", '1,2,"any,,5,6,7,8,9,10,11,12,13']
    file_lines = (
        make_file_lines(1, "airfoil", airfoil)
        + make_file_lines(2, "fires", fires)
        + make_file_lines(3, "airfoil", airfoil[1:], 1)
    )
    data_dir = add_rows(
        tmp_path,
        "file_lines",
        file_lines
        + make_file_lines(4, "fires", ["only,names"])
        + make_file_lines(5, "fires", [""]),
    )

    loaded_df = ingest.ingest_regression_files(spark, data_dir)
    assert collect_sorted_tuples(loaded_df, "file_id", "features", "target") == [
        (1, [1, 2, 3, 4, 5], -6),
        (2, [1, 2, 5, 6, 7, 8, 9, 10, 11, 12], 13),
        (3, [1, 2, 3, 4, 5], -6),
    ]
    schemas_df = ingest.infer_file_schemas(spark, data_dir)
    assert_matches_sql(schemas_df, ingest_sql.INFER_FILE_SCHEMAS, data_dir)
    assert collect_sorted_tuples(
        schemas_df.filter("file_id <> 2"),
        "column_name",
        "column_type",
        "n_values",
        "is_feature",
    ) == [
        ("a", "bigint", 3, True),
        ("b", "string", 3, False),
        ("c", "bigint", 2, True),
        ("d", "bigint", 2, True),
        ("e", "string", 3, False),
        ("f", "bigint", 3, False),
        ("names", "double", 0, False),
        ("only", "double", 0, True),
    ]


def test_panel_ingest_maps_columns_by_file_header(spark, tmp_path):
    header = '\ufeff"year",remark,fertility.rate,country,life.expectancy,region\r'
    body = [
        '1975,"a,b",2.5," Isle ""A"", B","NA",""\r',
        "19750,,1,C,1,R",
        "1975,,1,C,inf,R",
    ]
    body += ['1975,,1,C",1,R', "1,2", "  "]
    file_lines = make_file_lines(1, "countries", [header, *body]) + make_file_lines(
        2, "countries", body[:1], 1
    )
    data_dir = add_rows(
        tmp_path / "in",
        "file_lines",
        file_lines + make_file_lines(3, "countries", [f"year,{header[1:]}", body[0]]),
    )

    expected_row = (' Isle "A", B', None, 1975, None, 2.5)
    assert collect_sorted_tuples(
        ingest.ingest_panel_files(spark, data_dir, str(tmp_path))
    ) == [(1, 1, *expected_row)]
    rejected_df = read_job_output(
        spark, tmp_path, "ingest_panel_files", "rejected_files"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (2, "missing_header", 1),
        (3, "bad_header", 2),
    ]
    quarantine_df = read_job_output(
        spark, tmp_path, "ingest_panel_files", "quarantine"
    ).filter("file_id = 1")
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(quarantine_df, "line_no", "reason")
    ]
    assert reasons == [
        "bad_obs_year",
        "bad_life_expectancy",
        "bad_quoting",
        "wrong_field_count",
    ]

    add_rows(data_dir, "file_lines", make_file_lines(2, "countries", [header]))
    assert collect_sorted_tuples(
        ingest.ingest_panel_files(spark, data_dir, str(tmp_path))
    ) == [(1, 1, *expected_row), (2, 1, *expected_row)]
    assert (
        read_job_output(spark, tmp_path, "ingest_panel_files", "quarantine")
        .filter("file_id = 2")
        .count()
        == 0
    )


def test_panel_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [" a ", "a,b\tc", 'say "hi"', '"', '""', "a\nb", "a\r\nb", "\r", "\n"]
    texts += ["\\", '\\"', "NA", "Ø", "#", " ", "", None]
    records = [
        (2**40 + i, text, "007", None, NAN, INF, 1, NOW) for i, text in enumerate(texts)
    ]
    data_dir = add_rows(
        tmp_path,
        "country_years",
        [*records, (1, "\ufeffx", "1e3", None, 1 / 3, None, 1, NOW)],
    )
    assert_matches_sql(
        ingest.panel_file_round_trip(spark, data_dir),
        ingest_sql.PANEL_FILE_ROUND_TRIP,
        data_dir,
    )


def test_digit_round_trip_is_lossless_across_gzip_and_plain_files(spark, tmp_path):
    pixels = [
        1 / 3,
        -1e-300,
        1e300,
        *np.random.default_rng(0).normal(size=253).tolist(),
    ]
    data_dir = add_rows(
        tmp_path / "in", "digit_scans", [(row_id, 7, pixels) for row_id in range(20)]
    )
    assert (
        collect_sorted_tuples(
            ingest.digit_file_round_trip(spark, data_dir, str(tmp_path))
        )
        == [(7, pixels)] * 20
    )
    assert {
        path.suffix for path in tmp_path.glob("digit_file_round_trip/*/part-*")
    } == {".gz", ".txt"}


def test_row_ids_follow_file_order(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"{i} 0.5\n" for i in range(3000)))
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"3000 1\n3001 2\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        numbered_df = delimited.with_row_ids(
            delimited.read_headerless(spark, str(tmp_path), None)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_tuples(numbered_df, "row_id", "_c0") == [
        (i, i) for i in range(3002)
    ]
