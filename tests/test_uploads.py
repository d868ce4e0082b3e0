"""Test upload ingestion against a reference that parses each file with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re

import pytest

from stayline.functions.csv_text import MISSING_MARKERS
from stayline.plans import ingest
from stayline.queries import intake
from stayline.sources.inputs import read_feeds, read_table
from stayline.sources.schemas import FEED_FILES, UPLOADS
from stayline.sources.small import create_small_dataframe
from tests.support import assert_same_rows, day

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
DATE_FORMS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
)

# All files here are synthetic test data, and many are intentionally malformed.
VALID_FILES = {
    "transactions.csv": "product,amount,date,customer_id\nPlus,9.5,2025/01/02,a\n",
    "support_tickets.csv": 'customer_id,date,text\r\na,01/03/2025,"slow,\r\n""very"""\r\n',
    "social_mentions.csv": "customer_id,date,text,platform\n",
}
EDGE_CASE_TICKET_FILES = (
    "",
    "\n\r\n",
    BYTE_ORDER_MARK,
    BYTE_ORDER_MARK + '\n"customer_id","date","text"\n\na,2025-01-01\n\n',
    "customer_id,date,text,text\na,2025-01-01,first,second",
    'customer_id,date,text\n a ,2025-01-01,5" disk\\\n"NA",2025-01-01,""\n,2025-01-01,"a"b"c',
    'customer_id,date,text\na,2025-01-01,"never closed""\nb,2025-01-01,x\n',
    'customer_id,date,"text\n',
    "customer_id,date,text\na,2025-01-01,x,\n",
    'customer_id,date,text\n""\n \n,,\n',
    "Customer_ID, date,body\na,2025-01-01,x\n",
    "date,text\n2025-01-01,x,y\n",
    "customer_id,date,text,amount\na,2025-01-01,x,5\n",
    'resolution_time_hours,customer_id,date,text\n"12,5",a,2025-01-01,x\n"-1e1",a,2025-01-01,x\n',
)


def parse_date(text):
    for date_format in DATE_FORMS:
        try:
            parsed = dt.datetime.strptime(text, date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format) == text:
            return parsed.date()
    return None


def parse_number(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        else None
    )


def parse_file(file_name, content):
    """Return a file's (status, missing columns, record count, invalid date count) and typed records."""
    if content is None:
        return ("missing_file", None, None, None), []
    # Append a sentinel line to detect unclosed quotes, which make it part of the quoted field.
    buffer = io.StringIO(content.removeprefix(BYTE_ORDER_MARK) + "\nEND", newline="")
    *rows, last_row = [row for row in csv.reader(buffer) if row]
    if last_row != ["END"] or not rows or max(map(len, rows)) > len(rows[0]):
        return ("malformed", None, None, None), []
    header, *rows = rows
    if missing_columns := [
        column for column in FEED_FILES[file_name].required if column not in header
    ]:
        return ("missing_columns", ",".join(missing_columns), None, None), []

    records = []
    for row_number, row in enumerate(rows, start=1):
        fields = dict(reversed(list(zip(header, row))))
        non_null_fields = {
            column: text
            for column, text in fields.items()
            if text not in MISSING_MARKERS
        }
        amount, hours = (
            parse_number(non_null_fields.get(c, ""))
            for c in ("amount", "resolution_time_hours")
        )
        date = parse_date(non_null_fields.get("date", ""))
        records.append(
            (
                row_number,
                non_null_fields.get("customer_id"),
                date,
                amount,
                non_null_fields.get("text"),
                hours,
            )
        )
    invalid_date_count = sum(record[2] is None for record in records)
    return (
        "invalid_dates" if invalid_date_count else "ok",
        None,
        len(records),
        invalid_date_count,
    ), records


def reference_ingest(uploads_df):
    """Return the expected validation report and loaded records."""
    contents = {
        (row.delivery_id, row.file_name): row.content for row in uploads_df.collect()
    }
    report, loaded_records = [], []
    for delivery_id in {delivery_id for delivery_id, _ in contents}:
        parsed_files = {
            name: parse_file(name, contents.get((delivery_id, name)))
            for name in FEED_FILES
        }
        accepted = all(validation[0] == "ok" for validation, _ in parsed_files.values())
        for name, (validation, records) in parsed_files.items():
            report.append((delivery_id, name, *validation, accepted))
            loaded_records += [
                (delivery_id, name, *record) for record in records if accepted
            ]
    return report, loaded_records


@pytest.fixture(scope="module")
def odd_uploads_folder(spark, tmp_path_factory):
    rng = random.Random(3)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "x", " ", "\\", "NA", "\n2025-01-01,"]
    fuzzed_files = [
        "date,text,customer_id\n2025-01-01,"
        + "".join(rng.choices(tokens, k=rng.randrange(9)))
        for _ in range(1_500)
    ]
    rows = [(-1, "notes.txt", "only a stray file"), (-2, "transactions.csv", "alone")]
    for delivery_id, content in enumerate([*EDGE_CASE_TICKET_FILES, *fuzzed_files]):
        files = {**VALID_FILES, "support_tickets.csv": content}
        rows += [(delivery_id, name, text) for name, text in files.items()]
    input_dir = tmp_path_factory.mktemp("uploads")
    create_small_dataframe(spark, rows, UPLOADS.ddl).write.parquet(
        str(input_dir / "csv_uploads.parquet")
    )
    return str(input_dir)


@pytest.mark.usefixtures("every_key_hot")
@pytest.mark.parametrize("folder_fixture", ["larger_folder", "odd_uploads_folder"])
def test_validation_and_loading_match_reference_implementation(
    spark, request, folder_fixture
):
    input_dir = request.getfixturevalue(folder_fixture)
    expected_report, expected_records = reference_ingest(
        read_table(spark, input_dir, UPLOADS)
    )
    assert len({row[2] for row in expected_report}) == 5
    assert_same_rows(intake.validate_uploads(spark, input_dir), expected_report)
    assert_same_rows(intake.load_uploads(spark, input_dir), expected_records)


def test_large_file_with_long_unclosed_quote_is_malformed(table, store):
    lines = "a,2025-01-01,x\n" * 100_000
    content = f'customer_id,date,text\n{lines}"{lines}'
    report_df = ingest.check_uploads(
        table(UPLOADS.ddl, (1, "support_tickets.csv", content)), store
    )
    assert (
        report_df.where("file_name = 'support_tickets.csv'").first().status
        == "malformed"
    )


def test_load_is_idempotent_keeps_optional_columns_and_quarantines_rejected_files(
    spark, table, store
):
    rejected_files = [(2, "transactions.csv", "date\n")]
    rejected_files += [(2, "social_mentions.csv", "customer_id,date,text")]
    uploads_df = table(
        UPLOADS.ddl, *((1, *file) for file in VALID_FILES.items()), *rejected_files
    )
    ingest.load_uploads(uploads_df, store)
    ingest.load_uploads(uploads_df, store)

    feeds = read_feeds(spark, store.folder)
    purchases_df = feeds.purchases.select("customer_id", "date", "amount", "product")
    assert_same_rows(purchases_df, [("a", day("2025-01-02"), 9.5, "Plus")])
    tickets_df = feeds.tickets.select("text", "resolution_time_hours")
    assert_same_rows(tickets_df, [('slow,\r\n"very"', None)])
    assert feeds.mentions.isEmpty()
    reasons = [
        "support_tickets.csv: missing_file",
        "transactions.csv: missing_columns: customer_id,amount",
    ]
    assert_same_rows(
        store.read(ingest.QUARANTINE), [(*file, reasons) for file in rejected_files]
    )
