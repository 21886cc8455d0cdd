import csv
import gzip
import io
import random
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.functions.parsing import NULL_MARKERS, parse_column
from tallyhouse.schema import (
    BIGINT,
    BOOLEAN,
    CUSTOMER_FILE,
    DATE,
    INT,
    MONEY,
    TEXT,
    TRANSACTION_FILE,
)
from tallyhouse.sources.csv_files import (
    read_customers_csv,
    read_transactions_csv,
    write_csv,
)
from tests.builders import column, make_df, table
from tests.comparison import max_partition_size

HEADER = "transaction_id,customer_id,category,txn_date,amount,channel\n"

# The malformed strings are synthetic test data.
PARSING_CASES = [
    (
        BIGINT,
        {
            "42": 42,
            " 042.00 ": 42,
            "+7": 7,
            "-0": 0,
            "0" * 60 + "5": 5,
            "9223372036854775807": 2**63 - 1,
        },
    ),
    (
        BIGINT,
        dict.fromkeys(
            [
                "42.5",
                "42.",
                "1e3",
                "9223372036854775808",
                "4 2",
                "\t42",
                "42\n",
                "٤٢",
                " ",
                "#42",
            ]
        ),
    ),
    (INT, {"2147483647": 2**31 - 1, "2147483648": None}),
    (
        MONEY,
        {
            "+5.10": Decimal("5.1"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0.004" + "9" * 80: 0,
        },
    ),
    (
        MONEY,
        dict.fromkeys(
            [
                "$5.00",
                "1,204.50",
                ".5",
                "5.",
                "9999999999.995",
                "9" * 4000,
                "Infinity",
                "1d",
                "(5)",
            ]
        ),
    ),
    (
        DATE,
        dict.fromkeys(
            ["2024-02-29", " 2024-02-29 ", "2024-02-29 a\nb"], date(2024, 2, 29)
        ),
    ),
    (DATE, {"2024-02-29T23:59:00-11:00": date(2024, 2, 29), "0000-01-01": None}),
    (
        DATE,
        dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "03/15/2024",
                "2024-03",
                "2024-03-01x",
                "2024-03-01\n",
            ]
        ),
    ),
    (
        BOOLEAN,
        {
            "TRUE": True,
            " y ": True,
            "1": True,
            "No": False,
            "f": False,
            "0": False,
            "maybe": None,
            "1.0": None,
        },
    ),
    (TEXT, {" NA": " NA", "NONE": "NONE", " ": " ", **dict.fromkeys(NULL_MARKERS)}),
]


@pytest.fixture
def small_splits(settings):
    """Lower the input split size so that files of a few hundred bytes span multiple partitions."""
    settings({"spark.sql.files.maxPartitionBytes": "600"})


@pytest.fixture(params=["whole", "split"])
def any_splitting(request):
    if request.param == "split":
        request.getfixturevalue("small_splits")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("data_type", "readings"), PARSING_CASES)
def test_parse_column_returns_typed_value_or_null(
    spark, settings, data_type, readings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    raw_df = make_df(spark, "text string", [(text,) for text in readings]).repartition(
        1
    )
    assert (
        dict(raw_df.select("text", parse_column("text", data_type)).collect())
        == readings
    )


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = ["a\r\nb", "\r", "\n", " x ", '"', '""', '\\"', "a\\", ",", '",",']
    values += ["#x", "a\0b", "\N{BOM}x", "𠮷é", "a\uffffb", "a\u2028", "x" * 9000]
    source_df = table(
        spark,
        TRANSACTION_FILE,
        [{"category": value, "channel": value} for value in [*values, None]],
    )
    write_csv(
        source_df.select("category", *source_df.drop("category").columns),
        str(tmp_path / "csv"),
        rows_per_file=2,
    )
    result_df = read_transactions_csv(spark, str(tmp_path / "csv"))
    assert (
        result_df.count() == source_df.count()
        and result_df.select(source_df.columns).exceptAll(source_df).isEmpty()
    )


def test_resolves_columns_by_name_ignoring_order_and_case(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "1,7,Fees,2024-01-02,-3,ATM\n")
    (tmp_path / "b.csv").write_text(
        "\N{BOM}Amount, CHANNEL ,my.note,Txn_Date,Category,Customer_ID,transaction_id\r\n"
        "-3,ATM,x,2024-01-02,Fees,7,1\r\n",
        encoding="utf-8",
    )
    first, second = read_transactions_csv(
        spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    ).collect()
    assert first == second and first[:7] == (
        1,
        7,
        "Fees",
        date(2024, 1, 2),
        -3,
        "ATM",
        0,
    )


def test_reads_directory_with_mixed_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "1,7,Fees,2024-01-02,-3,ATM\n")
    (tmp_path / "b [new].csv").write_text(
        "customer_id,transaction_id,category,txn_date,amount,channel\n7,1,,,,\n"
    )
    assert column(read_transactions_csv(spark, str(tmp_path)), "customer_id") == [7, 7]


@pytest.mark.parametrize(
    ("written", "channel"),
    [
        ('"a,""b"""', 'a,"b"'),
        ('"a\nb"', "a\nb"),
        ('"a""\n""b"', 'a"\n"b'),
        ('5" disk', '5" disk'),
    ],
)
def test_splits_large_file_even_with_multiline_fields(
    spark, small_splits, as_if_large, tmp_path, written, channel
):
    (tmp_path / "a.csv").write_text(
        HEADER + f'1,7,"Fees",2024-01-02,-3,{written}\n' * 200
    )
    result_df = read_transactions_csv(spark, str(tmp_path))
    assert column(result_df, "channel") == [channel] * 200
    assert max_partition_size(result_df) < 150


@pytest.mark.parametrize("name", ["a.csv", "a.csv.gz"])
@pytest.mark.parametrize("letters", ['ab ,"', 'a,""\n\n\r'])
def test_record_boundaries_do_not_depend_on_compression_or_splits(
    spark, tmp_path, any_splitting, name, letters
):
    rng = random.Random(0)
    csv_text = ",".join(CUSTOMER_FILE.columns) + "\r\n"
    names = [
        "".join(rng.choices(letters, k=rng.choice([1, 2, 3, 9]))) for _ in range(300)
    ]
    names[100], names[200] = letters.replace('"', "") * 400, letters * 300
    for i, customer_name in enumerate(names):
        csv.writer(buffer := io.StringIO()).writerow(
            [i, customer_name, customer_name, *[""] * 16]
        )
        csv_text += buffer.getvalue().removesuffix("\r\n") + rng.choice(
            ["\n", "\r\n", "\r", "\n\n", "\r\n  \r\n"]
        )
    (tmp_path / name).write_bytes(
        (gzip.compress if name.endswith("gz") else bytes)(csv_text.encode())
    )

    result_df = read_customers_csv(spark, str(tmp_path)).select(
        "line_no", "customer_id", "customer_name", "malformed_line"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (i + 1, i, expected_name, None) for i, expected_name in enumerate(names)
    ]


@pytest.mark.parametrize("later_channel", ["POS", '"POS"'])
@pytest.mark.parametrize("later_rows", [0, 90])
def test_unclosed_quote_always_raises(
    spark, tmp_path, any_splitting, later_channel, later_rows
):
    row_prefix = "\n1,7,Fees,2024-01-02,-3,"
    channels = ["POS"] * 10 + ['"ATM'] + [later_channel] * later_rows
    (tmp_path / "a.csv").write_text(row_prefix.join([HEADER.strip(), *channels]))
    with pytest.raises(
        Exception, match='a.csv has a quote that is not properly closed, in: .*"ATM'
    ):
        read_transactions_csv(spark, str(tmp_path)).count()


def test_reads_compressed_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(f"{HEADER}1,7,,,,".encode()))
    (tmp_path / "b.csv").touch()
    assert column(read_transactions_csv(spark, str(tmp_path)), "customer_id") == [7]


def test_rejects_header_missing_required_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER.replace("amount", "sum"))
    with pytest.raises(ValueError, match="amount"):
        read_transactions_csv(spark, str(tmp_path))


def test_distinguishes_missing_values_invalid_values_and_malformed_rows(
    spark, tmp_path, any_splitting
):
    extra_field_line = "3,7,Fees,2024-01-02,1,204.50,ATM"
    (tmp_path / "a.csv").write_text(
        f"{HEADER}1,NA,,nan,,None\n2,x,Fees,soon,$5,ATM\n{extra_field_line}\n"
    )
    missing, invalid, malformed = read_transactions_csv(spark, str(tmp_path)).collect()
    assert (
        missing[:7] == (1, None, None, None, None, None, 0)
        and missing.malformed_line is None
    )
    assert invalid.invalid_fields == 3 and tuple(invalid.invalid_text) == (
        None,
        "x",
        "soon",
        "$5",
    )
    assert malformed.malformed_line == extra_field_line


def test_assigns_missing_line_numbers_in_file_order(spark, tmp_path, any_splitting):
    ids = list(range(90, 0, -1))
    for filename, file_ids in {"1.csv": ids[:10], "2.csv": ids[10:]}.items():
        body = "".join(f"\n{customer_id}{',' * 18}" for customer_id in file_ids)
        (tmp_path / filename).write_text(",".join(CUSTOMER_FILE.columns).title() + body)
    result_df = read_customers_csv(spark, str(tmp_path)).select(
        "line_no", "customer_id"
    )
    assert sorted(map(tuple, result_df.collect())) == list(enumerate(ids, 1))
