"""Tests for the CSV reader. All files are synthetic, and some are intentionally malformed."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from ledgerloom.operators import ordered
from ledgerloom.sources.csv_files import MalformedCsvError, read_csv
from tests.support import assert_rows_equal


@pytest.fixture(params=["128m", "700"], ids=["whole", "split"])
def read(spark, tmp_path, configure, request):
    """Return a function that writes text to a CSV file and reads it back as one or many input splits."""
    configure({"spark.sql.files.maxPartitionBytes": request.param})

    def read_csv_text(text: str):
        (tmp_path / "feed.csv").write_bytes(text.encode())
        return read_csv(spark, str(tmp_path / "feed.csv"))

    return read_csv_text


def make_hundred_row_csv(third_name: str) -> str:
    return "id,name\n" + "".join(
        f"{i},{third_name if i == 3 else 'an ordinary name'}\n" for i in range(1, 101)
    )


def test_quote_handling_matches_stdlib_csv_parser(read, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 50)
    rng = random.Random(1)

    def generate_field() -> str:
        content = "".join(
            rng.choices(['"', ",", "\n", "\r\n", "x", " ", "é"], k=rng.randint(0, 4))
        )
        return rng.choice(
            ['"' + content.replace('"', '""') + '"'] * 3
            + ["plain", '12"', '5" x 7" ad', ""]
        )

    line_endings = rng.choices(["\n", "\r\n"], k=250)
    text = (
        "a,b,c\n"
        + "".join(
            ",".join(generate_field() for _ in range(3)) + eol for eol in line_endings
        )
        + "a,b,c"
    )
    assert_rows_equal(read(text), list(csv.reader(io.StringIO(text, newline="")))[1:])


def test_handles_mixed_line_endings_blank_lines_and_short_records(read):
    df = read('\nid,day,id,\r\n1,2024-01-02\n   \n\r\n2,"a, b",3,2024-01-03\r\n')
    assert df.columns == ["id", "day", "id_2", "_3"]
    assert_rows_equal(
        df, [("1", "2024-01-02", None, None), ("2", "a, b", "3", "2024-01-03")]
    )


def test_unclosed_quote_error_reports_file_and_line(read):
    with pytest.raises(
        MalformedCsvError, match=r"Line 4 of \S+feed.csv has an unclosed quote"
    ):
        read(make_hundred_row_csv('"Acme'))


@pytest.mark.parametrize(
    "name, fault",
    [
        ("Acme, Ltd", "more fields than its header"),
        ('5" x 7" ad,extra', "more fields than its header"),
        ('"Acme" Ltd', "broken quoting"),
        ('"Acme\n4,"Hall"', "broken quoting|unclosed quote"),
    ],
)
def test_malformed_record_error_reports_file_and_line(read, name, fault):
    with pytest.raises(
        (PySparkException, MalformedCsvError),
        match=rf"Line 4 of \S+feed.csv has .*({fault})",
    ):
        read(make_hundred_row_csv(name)).count()


@pytest.mark.parametrize("name", ['12" pipe', '"two\nlines"'])
def test_file_with_stray_quote_or_multiline_field_is_read_in_parallel(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    (tmp_path / "feed.csv").write_text(make_hundred_row_csv(name))
    partition_counts = (
        read_csv(spark, str(tmp_path / "feed.csv"))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 100
        and max(row["count"] for row in partition_counts) < 30
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,name\n1,a\n")
    (tmp_path / "two.csv").write_text("name,id\nb,2\n")
    with pytest.raises(PySparkException, match="is not the header of the other files"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("text", ["", "\n", 'id,"name\n', "id,name\r1,a\r"])
def test_rejects_missing_or_malformed_header(spark, tmp_path, text):
    (tmp_path / "feed.csv").write_bytes(text.encode())
    with pytest.raises(MalformedCsvError, match="feed.csv has no readable header"):
        read_csv(spark, str(tmp_path / "feed.csv"))
