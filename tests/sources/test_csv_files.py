"""Test CSV reading and writing. All malformed input files are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from starmart.errors import HeaderMismatch, LoadError
from starmart.model.table import Table
from starmart.runtime.literals import create_literal_df
from starmart.runtime.session import configured
from starmart.sources.csv_files import (
    CsvFormat,
    read_export,
    read_inferred_export,
    write_csv,
)
from starmart.sources.screening import get_rejected_rows, get_valid_rows
from tests.support.exports import write_csv_exports
from tests.support.spark import (
    LARGE_DATA_SETTINGS,
    largest_task_share,
    collect_rows,
    collect_sorted,
)

NOTES = Table("staging", "notes", {"id": "bigint", "note": "string"})
RECEIPTS = Table(
    "staging",
    "receipts",
    {"id": "bigint", "day": "date", "price": "decimal(10,2)", "shop": "string"},
)

EDGE_CASE_NOTES = list(
    enumerate(
        "".join(chars)
        for n in (1, 2, 3)
        for chars in product('a ,"\\\n\r\t\0#é', repeat=n)
    )
)


@pytest.fixture
def export(tmp_path):
    def write_export(
        text: str, name: str = "export.csv", encoding: str = "utf-8"
    ) -> str:
        (tmp_path / name).write_bytes(text.encode(encoding))
        return str(tmp_path / name)

    return write_export


@pytest.mark.parametrize("without", ["", "\r\n"], ids=["with line breaks", "without"])
def test_round_trip_preserves_special_characters(spark, tmp_path, without):
    notes = [
        (note_id, note)
        for note_id, note in EDGE_CASE_NOTES
        if set(note).isdisjoint(without)
    ]
    write_csv(create_literal_df(spark, notes, NOTES.ddl), str(tmp_path))
    assert (
        collect_sorted(get_valid_rows(read_export(spark, str(tmp_path), NOTES), NOTES))
        == notes
    )


def test_reads_utf16_encoding(spark, export):
    path = export("id,note\n1,é\n2,ザ\n", encoding="utf-16")
    parsed_df = read_export(spark, path, NOTES, CsvFormat(encoding="UTF-16"))
    assert collect_rows(get_valid_rows(parsed_df, NOTES)) == [(1, "é"), (2, "ザ")]


def test_reads_crlf_line_endings(spark, tmp_path):
    notes = [(note_id, note) for note_id, note in EDGE_CASE_NOTES if "\r" not in note]
    exports_dir = write_csv_exports(tmp_path, {NOTES: notes}, [NOTES])
    assert (
        collect_sorted(
            get_valid_rows(read_export(spark, f"{exports_dir}/notes.csv", NOTES), NOTES)
        )
        == notes
    )


def test_rejected_rows_include_reason_code_and_raw_text(spark, export):
    path = export(
        'id,day,price,shop\n1,2025-01-31,9.5,""\n,bad,1,a\nx,2025-01-01,1,b\n4,2025-02-30,?,c\n5,short\n6,,,,\n'
    )
    parsed_df = read_export(spark, path, RECEIPTS)
    assert collect_rows(get_valid_rows(parsed_df, RECEIPTS)) == [
        (1, date(2025, 1, 31), Decimal("9.5"), None)
    ]
    assert get_valid_rows(parsed_df, RECEIPTS).count() == 1
    assert collect_rows(
        get_rejected_rows(parsed_df), "reason_code", "column_name", "id", "line_text"
    ) == [
        ("MISSING_KEY", "id", None, None),
        ("UNREADABLE_VALUE", "id", "x", None),
        ("UNREADABLE_VALUE", "day", "4", None),
        ("MALFORMED_LINE", None, "5", "5,short"),
        ("MALFORMED_LINE", None, "6", "6,,,,"),
    ]


def test_unclosed_quote_raises_but_mid_field_quote_is_allowed(spark, export):
    with pytest.raises(LoadError, match="never closed"):
        read_export(spark, export('id,note\n1,"open\n2,b\n'), NOTES)
    mid_field_quote_df = read_export(
        spark, export('id,note\n1,12" rule\r\n2,b\n'), NOTES
    )
    assert collect_rows(get_valid_rows(mid_field_quote_df, NOTES)) == [
        (1, '12" rule'),
        (2, "b"),
    ]


def test_detects_multiline_values_in_custom_dialect(spark, export):
    parsed_df = read_export(
        spark, export("id;note\n1;'a,\"\nb'\n"), NOTES, CsvFormat(";", "'")
    )
    assert collect_rows(get_valid_rows(parsed_df, NOTES)) == [(1, 'a,"\nb')]


def test_unclosed_quote_rejects_only_its_line_when_multiline_is_disabled(spark, export):
    path = export('id,day,price,shop\n1,"2025\n2,,,a\n')
    parsed_df = read_export(spark, path, RECEIPTS, CsvFormat(multiline=False))
    assert collect_rows(parsed_df, "id", "reason_code") == [
        ("1", "MALFORMED_LINE"),
        ("2", None),
    ]


def test_columns_are_matched_by_name(spark, export):
    parsed_df = read_export(
        spark, export("\ufeffnote,extra,id\nhello,ignored,1\n"), NOTES
    )
    assert collect_rows(get_valid_rows(parsed_df, NOTES)) == [(1, "hello")]


@pytest.mark.parametrize("text", ["id,remark\n1,a\n", "ID,NOTE\n1,a\n", ""])
def test_header_mismatch_reports_missing_column(spark, export, text):
    with pytest.raises(HeaderMismatch, match="note of staging.notes"):
        read_export(spark, export(text), NOTES)


def test_inconsistent_part_file_headers_raise(spark, export, tmp_path):
    export("id,note\n1,2\n", "part-0.csv")
    export("note,id\n3,4\n", "part-1.csv")
    with pytest.raises(HeaderMismatch, match="header of the other parts"):
        read_export(spark, str(tmp_path), NOTES)


def test_reads_custom_dialect(spark, export):
    dialect = CsvFormat(
        ";",
        "'",
        "ISO-8859-1",
        date_format="dd/MM/yyyy",
        header=False,
        trim=["id", "shop"],
    )
    parsed_df = read_export(
        spark,
        export(" 7 ;31/01/2025;2;' l''été; '\n", encoding="latin-1"),
        RECEIPTS,
        dialect,
    )
    assert collect_rows(get_valid_rows(parsed_df, RECEIPTS)) == [
        (7, date(2025, 1, 31), 2, "l'été;")
    ]


@pytest.mark.parametrize(
    "characters", ['ab,"', 'a,"\n\r'], ids=["without line breaks", "with"]
)
def test_large_file_is_split_across_tasks_without_corrupting_values(
    spark, export, characters
):
    rng, buffer = Random(1), io.StringIO()
    lengths = [
        9000 if note_id == 2000 else rng.randint(1, 9) for note_id in range(4000)
    ]
    notes = [
        (note_id, "".join(rng.choices(characters, k=length)))
        for note_id, length in enumerate(lengths)
    ]
    csv.writer(buffer).writerows([NOTES.columns, *notes])
    with configured(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.files.maxPartitionBytes": "4096"}
    ):
        valid_df = get_valid_rows(
            read_export(spark, export(buffer.getvalue()), NOTES), NOTES
        )
        assert collect_sorted(valid_df) == notes
        assert largest_task_share(valid_df) < 0.2


def test_rows_between_stray_quotes_are_not_silently_merged(spark, export):
    path = export(
        "id,note\n"
        + "".join(
            f'{n},"Rabat\n' if n in (10, 900) else f"{n},Rabat\n" for n in range(1000)
        )
    )
    with pytest.raises(LoadError, match="stray quote.*10,"):
        read_export(spark, path, NOTES)
    parsed_df = read_export(spark, path, NOTES, CsvFormat(multiline=False))
    assert get_valid_rows(parsed_df, NOTES).count() == 998
    assert collect_sorted(get_rejected_rows(parsed_df), "line_text") == [
        ('10,"Rabat',),
        ('900,"Rabat',),
    ]


def test_schema_inference_does_not_lose_precision(spark, export):
    inferred_df = read_inferred_export(
        spark, export("id,note\n1.5E3,\n9007199254740993,\n"), NOTES
    )
    assert collect_rows(inferred_df, "id") == [(1500,), (9007199254740993,)]
    with pytest.raises(SparkRuntimeException, match="Unreadable price: 1.239"):
        read_inferred_export(
            spark, export("id,day,price,shop\n1,,1.239,\n"), RECEIPTS
        ).collect()


def test_inferred_types_are_cast_to_declared_schema(spark, export):
    inferred_df = read_inferred_export(
        spark, export("id,day,price,shop\n+1,2025-01-31,1.5E3,007\n"), RECEIPTS
    )
    assert collect_rows(inferred_df) == [(1, date(2025, 1, 31), 1500, "007")]
    with pytest.raises(SparkRuntimeException, match="Unreadable price: cheap"):
        read_inferred_export(
            spark, export("id,day,price,shop\n1,,cheap,\n"), RECEIPTS
        ).collect()
    with pytest.raises(SparkRuntimeException, match="Unreadable id: 2.7"):
        read_inferred_export(
            spark, export("id,day,price,shop\n2.7,,,\n"), RECEIPTS
        ).collect()
