"""End-to-end CLI tests, from raw input files to job output."""

import gzip

import numpy as np
import pytest

from foldwise.cli import main
from foldwise.plans.imports import import_files
from foldwise.plans.ingest import ingest_image_files
from tests.helpers import read_job_output, collect_sorted_tuples
from tests.test_ingest import encode_idx_labels, encode_idx_images


def test_imports_gzip_file_and_builds_digit_gallery(spark, tmp_path, capsys):
    source_path = tmp_path / "scans.gz"
    tables_dir = str(tmp_path / "tables")
    lines = [f"{label}{' -1.000' * 256} \n" for label in ("9.0000", "2.5", "4", "6")]
    source_path.write_bytes(gzip.compress("".join(lines).encode()))

    main(
        [
            "import_files",
            "--input",
            str(source_path),
            "--output",
            tables_dir,
            "--data-set",
            "digits",
        ]
    )
    main(
        [
            "digit_gallery",
            "--input",
            tables_dir,
            "--output",
            str(tmp_path),
            "--gallery",
            "0",
            "--single",
            "2",
        ]
    )
    gallery_df = (
        read_job_output(spark, tmp_path, "digit_gallery", "result")
        .select("view_name", "row_id", "label")
        .distinct()
    )
    assert collect_sorted_tuples(gallery_df) == [("gallery", 0, 9), ("single", 3, 6)]
    assert "Stored in" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("data_set", "content", "expected"),
    [
        (
            "airfoil",
            "Hz\ta\tc\tv\tt\tdB\r\n800\t0\t0.3\t71.3\tx\t126.2\r\n",
            (0, 800, 0.0, 0.3, 71.3, None, 126.2),
        ),
        (
            "fires",
            "X,Y,m,d,a,b,c,e,f,g,h,i,area\n7,5,mar,fri,1,2,3,4,5,6,7,8,9\n",
            (0, 7, 5, "mar", "fri", 1, 2),
        ),
        ("mail", "0.5 " * 57 + "1\n", (0, *[0.5] * 6)),
        (
            "countries",
            '"year","life.expectancy","country","fertility.rate","region"\n1975,NA,"A, B",2.5,"North"\n',
            (0, "A, B", "North", 1975, None, 2.5, None),
        ),
    ],
)
def test_imports_text_files_as_input_tables(
    spark, tmp_path, data_set, content, expected
):
    (tmp_path / "file").write_bytes(content.encode())
    (row,) = collect_sorted_tuples(
        import_files(spark, str(tmp_path / "file"), str(tmp_path), data_set)
    )
    assert row[:7] == expected


def test_pairs_image_and_label_files_by_name(spark, tmp_path):
    (tmp_path / "images").mkdir()
    (tmp_path / "images" / "part-images-idx3-ubyte.gz").write_bytes(
        gzip.compress(encode_idx_images(np.full((1, 784), 51)))
    )
    (tmp_path / "images" / "part-labels-idx1-ubyte").write_bytes(encode_idx_labels([8]))
    import_files(spark, str(tmp_path / "images"), str(tmp_path), "images")
    assert collect_sorted_tuples(
        ingest_image_files(spark, str(tmp_path)), "label", "pixels"
    ) == [(8, [0.2] * 784)]
