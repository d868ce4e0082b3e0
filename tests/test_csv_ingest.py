from __future__ import annotations

import csv
import gzip
import io
import itertools
import random

import pytest

from stayline.errors import InvalidInputError, MissingTableError
from stayline.plans.ingest import ingest_csv_files
from stayline.session import default_options
from stayline.sources import csv_records
from stayline.sources.csv_files import read_csv
from stayline.sources.inputs import read_feeds, read_message_log
from stayline.sources.schemas import MESSAGE_LOG, TableSpec
from stayline.sources.store import TableStore
from tests.support import assert_same_rows, assert_same_table, day

HEADER = "customer_id,date,text"
DAY = "2025-01-01"
UNCLOSED = "mentions.csv has an unclosed quote"
SURPLUS = "mentions.csv has a record with surplus"
ANY_TABLE = TableSpec("any", {}, ())

# Synthetic CSV files for these tests.
FILES = {
    "transactions.csv": (
        "amount,shop.code,date,customer_id\n"
        "12.5,007,2025-01-02T23:59:59.5-08:00,a\n"
        "NA,008,01/05/2025,NULL\n"
        "Infinity,009,2025/01/03,a\n"
    ),
    "support_tickets.csv": (
        'customer_id,date,text\na,2025-01-02," C:\\ ""é"",\r\n"\n#b,2025-01-02,n/a\n'
    ),
    "social_mentions.csv": "\N{ZERO WIDTH NO-BREAK SPACE}customer_id,date,text\r\n\r\n",
}


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes FILES to a new folder, with overrides (None omits a file)."""
    counter = itertools.count()

    def make_source_folder(overrides=None):
        folder = tmp_path / f"source{next(counter)}"
        folder.mkdir()
        for name, content in {**FILES, **(overrides or {})}.items():
            if content is not None:
                (folder / name).write_bytes(content.encode(errors="surrogateescape"))
        return str(folder)

    return make_source_folder


def test_ingest_maps_columns_by_name_and_preserves_text(spark, source, store):
    ingest_csv_files(source(), store)
    summary = ingest_csv_files(source(), store)

    feeds = read_feeds(spark, store.folder)
    tickets = feeds.tickets.select("customer_id", "text")
    assert_same_rows(tickets, [("a", ' C:\\ "é",\r\n'), ("#b", None)])
    assert_same_rows(
        feeds.purchases.select("`shop.code`"), [("007",), ("008",), ("009",)]
    )
    assert_same_rows(
        summary,
        [
            ("purchases", 3, 1, day("2025-01-02"), day("2025-01-05"), 12.5, 0),
            ("support_tickets", 2, 0, day("2025-01-02"), day("2025-01-02"), 0, 11),
            ("social_mentions", 0, 0, None, None, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        (None, MissingTableError, "absent: .*social_mentions.csv"),
        ("", InvalidInputError, "lacks required columns: customer_id, date, text"),
        ("customer_id,Date\n", InvalidInputError, "lacks required columns: date, text"),
        (
            "customer_id,date,text\na,,x\n",
            InvalidInputError,
            "1 missing or unreadable date",
        ),
        (
            "customer_id,date,text\na,2025-02-30,x\n",
            InvalidInputError,
            "social_mentions.csv has 1",
        ),
        (
            f'{HEADER}\na,{DAY},"one\nb,{DAY},two\nc,{DAY},x\n',
            InvalidInputError,
            UNCLOSED,
        ),
        (f'{HEADER}\na,{DAY},"one\nb,{DAY},"two"\n', InvalidInputError, UNCLOSED),
        (f"{HEADER}\nb,{DAY},great, but terrible\n", InvalidInputError, SURPLUS),
        (f"{HEADER},amount\nb,{DAY},x,1,250.00\n", InvalidInputError, SURPLUS),
        (f"{HEADER},more\ra,{DAY},x,y\r", InvalidInputError, "neither LF nor CRLF"),
        (f"{HEADER},Text\n", InvalidInputError, "names a column twice"),
        (
            f"{HEADER}\na,{DAY},caf\udce9\n",
            InvalidInputError,
            "mentions.csv is not UTF-8",
        ),
    ],
)
def test_ingest_writes_nothing_if_last_file_is_invalid(
    source, store, content, error, message
):
    with pytest.raises(error, match=message):
        ingest_csv_files(source({"social_mentions.csv": content}), store)
    assert store.notes("purchases") is None


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    alphabet = 'a ",\\\n\r\t#'
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    df = table(
        "first string, number int, last string", *zip(texts, itertools.count(), texts)
    )
    store = TableStore(spark, str(tmp_path), "csv")
    assert_same_table(store.write("texts", df), df)
    assert_same_table(
        read_csv(spark, store.path("texts"), TableSpec("", {"number": "int"}, ())), df
    )


@pytest.mark.parametrize(
    ("content", "texts"),
    [
        (f'{HEADER}\r\na,{DAY},"x\r\ny"\r\n', ["x\r\ny"]),
        (f'{HEADER}\na,{DAY},"x\0""y"\n', ['x\0"y']),
        (f"{HEADER}\na,{DAY},one\r\nb,{DAY},NA\r\n", ["one", None]),
        (
            f"{HEADER}\r\na,{DAY},one\nb,{DAY},two\nc,{DAY},three",
            ["one", "two", "three"],
        ),
        (
            f'\n{HEADER}\na,{DAY},a 5" screen\n\nb,{DAY}\n{HEADER}',
            ['a 5" screen', None, "text"],
        ),
    ],
)
def test_read_csv_handles_line_endings_and_special_characters(
    spark, tmp_path, content, texts
):
    (tmp_path / "file.csv").write_bytes(content.encode())
    actual = read_csv(spark, str(tmp_path / "file.csv"), ANY_TABLE).select("text")
    assert_same_rows(actual, [(text,) for text in texts])


def test_read_csv_parses_in_parallel_across_arbitrary_split_boundaries(spark, tmp_path):
    rng = random.Random(1)

    def make_field():
        text = "".join(
            rng.choices(["a", "é", ",", '""', "\n", "\r\n"], k=rng.choice([0, 3, 9]))
        )
        return rng.choice([f'"{text}"', f'"{text}"', "bare", 'stray"quote', ""])

    records = [
        ",".join(make_field() for _ in range(3)) + rng.choice(["\n", "\r\n"])
        for _ in range(200)
    ]
    records.insert(100, 'x,"' + "longer than a split\n" * 60 + '",z\n')
    content = "".join(["a,b,c\n", *records])
    (tmp_path / "one.csv").write_bytes(content.encode())
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(content.encode()))
    _, *expected = csv.reader(io.StringIO(content, newline=""))
    with default_options(spark, {"spark.sql.files.maxPartitionBytes": 211}):
        assert (
            csv_records._read_lines(
                spark, str(tmp_path / "one.csv")
            ).rdd.getNumPartitions()
            > 20
        )
        assert_same_rows(
            read_csv(spark, str(tmp_path), ANY_TABLE, missing=["-"]), expected * 2
        )


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(InvalidInputError, match="differ in header"):
        read_csv(spark, str(tmp_path), ANY_TABLE)


@pytest.mark.parametrize(
    ("records", "message"),
    [
        ('1,a,True,x,"open,\n2,b,True,x,y,\n', "an unclosed quote"),
        ("1,a,True,x,well, well,\n", "a record with surplus fields"),
        ('1,a,True,x,"' + "on and on\n" * 20 + '",\n', "a quote left open"),
    ],
)
def test_read_message_log_rejects_malformed_records(
    spark, tmp_path, monkeypatch, records, message
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    (tmp_path / "log.csv").write_text(",".join(MESSAGE_LOG.types) + "\n" + records)
    with pytest.raises(InvalidInputError, match=f"log.csv has {message}"):
        read_message_log(spark, str(tmp_path / "log.csv"))
