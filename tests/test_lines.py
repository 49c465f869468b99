"""Parsing raw release lines: decoding, splitting, cleaning and typing."""

from pyspark.sql import functions as F

from postal_spark.operators.quarantine import split_lines
from postal_spark.release import SourceTable
from postal_spark.sources.lines import cleaned_field_list, stage_release_lines, type_staged
from postal_spark.schema import SPECS


def _lines(spark, file_name, raw_lines):
    rows = [(file_name, i + 1, bytearray(b)) for i, b in enumerate(raw_lines)]
    return spark.createDataFrame(rows, "file_name string, line_pos bigint, line binary")


def test_parse_number_sections(spark):
    raw = [
        b"11@ 275 @367@D",
        b"12@1@2@A\r",
        b"",
        b"13@1",
        b"12a@1@2@A",
        b"+14@1@2@x@extra",
        b"3.0@\xa0@\t@P",
        b"15@a\x85b@ \x85@E",
    ]
    lines = _lines(spark, "LOG_NUM_SEC.TXT", raw)
    staged = stage_release_lines(lines, "log_num_sec")
    typed = type_staged(staged, SPECS["log_num_sec"], ["line_pos"]).orderBy("line_pos").collect()
    got = [tuple(r) for r in typed]
    assert got == [
        (1, 11, "275", "367", "D"),
        (2, 12, "1", "2", "A"),
        (3, None, None, None, None),
        (4, 13, "1", None, None),
        (5, None, "1", "2", "A"),
        (6, 14, "1", "2", "x"),
        (7, None, None, None, "P"),
        (8, 15, "a\x85b", None, "E"),
    ]


def test_quarantine_reasons(spark):
    raw = [b"11@275@367@D", b"", b"12a@1@2@A", b"13@1@2@x", b"14@12345678901@2@A"]
    lines = _lines(spark, "LOG_NUM_SEC.TXT", raw)
    staged = stage_release_lines(lines, "log_num_sec")
    typed = type_staged(staged, SPECS["log_num_sec"], ["line_pos"])
    accepted, rejected = split_lines(SourceTable("log_num_sec", typed, staged), "LOG_NUM_SEC.TXT")
    got = {r["line_pos"]: r["reasons"] for r in rejected.collect()}
    assert got == {
        2: ["missing_required", "short_row"],
        3: ["missing_required", "not_integer"],
        4: ["bad_code"],
        5: ["too_long"],
    }
    assert [r["line_pos"] for r in accepted.collect()] == [1]


def test_clean_field_list_keeps_every_field(spark):
    lines = _lines(spark, "X.TXT", [b"a @@ b@", b""])
    got = [r[0] for r in lines.orderBy("line_pos").select(cleaned_field_list(F.col("line"))).collect()]
    assert got == [["a", None, "b", None], [None]]
