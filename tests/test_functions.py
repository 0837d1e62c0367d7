"""Tests for column expressions. The malformed cells are synthetic test data."""

import math
import random
from datetime import timedelta
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingdesk.functions import cells, dates, links, text
from tests.support import by_hand
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import UTC_TIMESTAMP, parse_time, day


def filing_time_in_2025(cell):
    return cells.parse_filing_time(cell, F.lit(day("2025-06-01")))


def evaluate_expression(spark, expression, inputs, kind=None):
    df = spark.createDataFrame(pa.table({"input": pa.array(inputs, kind)}))
    return to_records(df.select("input", expression(F.col("input")).alias("output")))


def assert_expression_results(spark, expression, cases, kind=None):
    expected = [{"input": value, "output": output} for value, output in cases.items()]
    assert_same_rows(
        evaluate_expression(spark, expression, list(cases), kind), expected
    )


def test_parses_trade_dates(spark):
    valid = dict.fromkeys(
        ["Jun 04 '24", "jun 4 '24", "JUN  4  '24"], parse_time("2024-06-04")
    )
    valid |= {
        "Jun 24 '68": parse_time("2068-06-24"),
        "Jun 24 '69": parse_time("1969-06-24"),
    }
    invalid = [
        "Feb 30 '24",
        "Feb 29 '23",
        "Jun 0 '24",
        "June 4 '24",
        "Nov 22",
        "Jun 4 '2024",
        "",
    ]
    assert_expression_results(spark, cells.trade_date, valid | dict.fromkeys(invalid))


def test_parses_filing_times(spark):
    valid = {
        "Nov 3 9:17 PM": parse_time("2025-11-03 21:17"),
        "Nov 23 12:00 AM": parse_time("2025-11-23 00:00"),
        "Nov 23 00:17 AM": parse_time("2025-11-23 00:17"),
        "nov  23  0:05  PM": parse_time("2025-11-23 12:05"),
    }
    invalid = [
        "Nov 23 09:17 pm",
        "Nov 23 13:17 PM",
        "Feb 29 09:17 PM",
        "Nov 3 9:60 PM",
        "Nov 3",
        "",
    ]
    assert_expression_results(
        spark, filing_time_in_2025, valid | dict.fromkeys(invalid)
    )


def test_filing_times_support_year_rollover(spark):
    cases = {
        "Dec 31 5:00 PM": parse_time("2024-12-31 17:00"),
        "Feb 29 5:00 PM": parse_time("2024-02-29 17:00"),
        "Jan 1 11:59 PM": parse_time("2025-01-01 23:59"),
    }
    assert_expression_results(
        spark,
        lambda cell: cells.parse_filing_time(cell, F.lit(day("2025-01-01")), True),
        cases,
    )


def test_parses_prices(spark):
    valid = {
        "1e3": 1e3,
        ".5": 0.5,
        "12.": 12.0,
        "0x1p-2": 0.25,
        "NaN": math.nan,
        "-inf": -math.inf,
    }
    invalid = ["1,234.50", "$5", "", "1.5d", "1.5f", "1e999", "0x10", "-nan", "1 5"]
    assert_expression_results(spark, cells.price, valid | dict.fromkeys(invalid))


def test_parses_integers_with_thousands_separators(spark):
    valid = {
        "1,234": 1234,
        "1,2,3": 123,
        "-5": -5,
        "+5": 5,
        "-9,223,372,036,854,775,808": -(2**63),
    }
    invalid = ["12.0", "1e3", "9223372036854775808", "", ",", "1 200", "１２"]
    assert_expression_results(
        spark, cells.grouped_integer, valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    ("expression", "plain", "samples"),
    [
        (cells.trade_date, by_hand.trade_date, ["Feb 28 '24", "Dec 1 '99"]),
        (
            filing_time_in_2025,
            lambda cell: by_hand.filing_time(cell, 2025),
            ["Apr 30 11:05 PM"],
        ),
        (cells.price, by_hand.price, ["-12.5e30", "0x1.8p1", "Infinity", "nan"]),
        (cells.grouped_integer, by_hand.integer, ["-1,234", "922337203685477580"]),
    ],
)
def test_parsers_match_python_reference_on_fuzzed_cells(
    spark, expression, plain, samples
):
    rng = random.Random(0)

    def mutate(cell):
        position = rng.randrange(len(cell) + 1)
        inserted = rng.choice([*" 0129+-.,:'eEpAx\n", ""])
        return cell[:position] + inserted + cell[position + rng.randrange(2) :]

    fuzzed = {mutate(mutate(rng.choice(samples))) for _ in range(5000)}
    assert_expression_results(
        spark, expression, {cell: by_hand.parse_or_none(plain, cell) for cell in fuzzed}
    )


def test_trim_strips_exactly_unicode_whitespace(spark):
    cases = {
        f"{by_hand.SPACES}a b{by_hand.SPACES}": "a b",
        "\x1fa": "\x1fa",
        "àÅ": "àÅ",
        None: "",
    }
    assert_expression_results(spark, text.trimmed, cases)


def test_utc_day_before_and_after_epoch(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
        "2024-06-24 23:59:59.999999",
    ]
    assert_expression_results(
        spark,
        dates.utc_day,
        {parse_time(ts): day(ts) for ts in timestamps},
        UTC_TIMESTAMP,
    )


@pytest.mark.parametrize("start", ["1969-12-27", "2024-06-21", "2024-06-23"])
def test_weekdays_between(spark, start):
    one_day = timedelta(days=1)
    start_date = day(start)
    end_dates = [start_date + offset * one_day for offset in range(30)]
    cases = {
        end: int(np.busday_count(start_date + one_day, end + one_day))
        for end in end_dates
    }
    assert_expression_results(
        spark, lambda end: dates.weekdays_between(F.lit(start_date), end), cases
    )


def test_escaped_links_decode_to_original_ticker(spark):
    style = links.LinkStyle(host="q.example", escape=True)
    tickers = ["BRK.B", "A&B <'x'>", "É %s", ""]
    rows = evaluate_expression(
        spark, lambda ticker: links.quote_link(ticker, style), tickers
    )
    assert (
        rows[0]["output"] == "<a href='https://q.example/quote.ashx?t=BRK.B'>BRK.B</a>"
    )
    assert rows[1]["output"].endswith("'>A&amp;B &lt;'x'&gt;</a>")
    assert [
        unquote_plus(row["output"].split("'")[1].split("=")[1]) for row in rows
    ] == tickers
