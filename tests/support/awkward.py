"""Generate small random test tables with deliberately corrupted synthetic data.

Values are sampled from small pools so that ties, duplicates and boundary cases are common.
"""

import math
import random
import uuid
from datetime import timedelta

from tests.support.rows import (
    HEADER,
    TRADE,
    parse_time,
    to_cells,
    listing_html,
    midnight,
)

YEAR_END = parse_time("2024-12-27")
TICKERS = ["AAA"] * 12 + [
    "",
    "aaa",
    "A&B <'x'>",
    "É~*",
    "\U0001d400" * 20,
    "￮",
    "Ann Lee",
]
TICKERS += [f"T{i}" for i in range(20)]
OWNERS = ["Ann Lee"] * 6 + [
    "",
    "ANN  LEE.",
    "Ann\xa0Lea",
    "An Lea",
    "AAA",
    "a:b",
    ".",
    "x" * 2000,
]
OWNERS += [
    "x" * 1999,
    "Bo Ek",
    "Bo Ék",
    "Bo \U0001d400k",
    "Fund I, L.P.",
    "Fund II LP",
    "q",
]
ROLES = ["CEO", "ceo", " Chief  Officer ", "chief officer", "Director\xa0", ""]
EDGE_CASE_CELLS = {
    3: [
        "Feb 30 '24",
        "jun  4 '69",
        "Jun 24 '68",
        "June 4 '24",
        "Foo 1 '24",
        "Jan 0 '24",
        None,
    ],
    4: ["buy", " Sale\N{EM SPACE}", "Gift", None],
    5: [
        "1e3",
        ".5",
        "0x1.8p-2",
        "-INF",
        "+nan",
        "1,234.50",
        "1.5d",
        "1e999",
        "1_0",
        "",
        "5.",
    ],
    6: ["1,2,3", "+5", "12.0", "１２", "9223372036854775808", "12\n,", ","],
    7: ["n/a", "1 200", "-0", "007"],
    8: ["-9,223,372,036,854,775,808", "1e3"],
    9: [
        "Jan 2 00:17 AM",
        "Jan 2 13:17 PM",
        "DEC  31  9:17  PM",
        "Jan 1 9:17 pm",
        "Feb 29 1:00 AM",
    ],
}


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    stored_trades = _generate_stored_trades(rng)
    batches, staged_trades = _generate_staged_batches(rng, stored_trades)
    pages, listing_rows = _generate_listings(rng)
    log_entries = [(0, 3), (1, -1), (2, -1), (2, 0), (3, -30), (3, -2)]
    return {
        "insider_trades": stored_trades,
        "load_log": [
            {"seq": seq, "updated_at": midnight(YEAR_END, n).date()}
            for seq, n in log_entries
        ],
        "page_snapshots": pages,
        "listing_rows": listing_rows,
        "staged_batches": batches,
        "staged_trades": staged_trades,
    }


def _generate_trade(rng, filing_day):
    filing_urls = [
        f"https://filings.example/{filing_day:%j}?a&b={i}" for i in (1, 2, 3)
    ]
    return {
        "ticker": rng.choice(TICKERS),
        "owner": rng.choice(OWNERS),
        "relationship": rng.choice(ROLES),
        "transaction_date": midnight(
            filing_day, -rng.choice([-1, 0, 1, 1, 2, 7, 8, 30, 60, 182])
        ),
        "transaction_type": rng.choice(
            ["Buy", "Buy", "Buy", "Sale", "Sale", "", "buy"]
        ),
        "cost": rng.choice(
            [1.5, 2.25, 10.0, 1234.5] * 4 + [0.0, -1.0, math.nan, math.inf]
        ),
        "shares": rng.choice([0, -10, 10, 10, 20, 30]),
        "value": rng.choice(
            [0, -15, 15, 15, 45, 100, 300, 900, 400_000, 1_000_000, 2**53 + 1]
        ),
        "shares_total": rng.choice([-10, 0, 10, 20, 30, 40, 50]),
        "notification_date": filing_day
        + timedelta(minutes=rng.choice([0, 600, 600, 1439])),
        "url": rng.choice(["", *filing_urls]),
    }


def _generate_trades(rng, filing_day, count):
    trades = [_generate_trade(rng, filing_day) for _ in range(count)]
    return trades + rng.sample(trades, count // 6)


def _generate_stored_trades(rng):
    day_offsets = (-186, -185, -88, -60, -40, -31, -7, -3, -1, 0, 1, 6)
    trades = [
        row
        for n in day_offsets
        for row in _generate_trades(rng, midnight(YEAR_END, n), 45)
    ]
    trades += _generate_trades(rng, midnight(YEAR_END, -2), 12) * 2
    trades += _generate_trades(rng, midnight(YEAR_END, -9), 2) * 4
    for day_offset, side in ((-10, ""), (-11, "Buy"), (-12, "Sale")):
        trades.append(
            {
                **_generate_trade(rng, midnight(YEAR_END, day_offset)),
                "transaction_type": side,
            }
        )
    trades.append({**trades[0], "ticker": "L" * 21})
    trades.append({**trades[1], "transaction_date": parse_time("1969-12-31 23:30")})
    rng.shuffle(trades)
    return [{"id": str(uuid.UUID(int=rng.getrandbits(128))), **row} for row in trades]


def _generate_staged_batches(rng, stored_trades):
    batches, staged_trades = [], []
    for batch_id in rng.sample(range(100), 16):
        submitted_at = midnight(YEAR_END, rng.randrange(8)) + timedelta(
            hours=rng.choice([0, 9])
        )
        batches.append({"batch_id": batch_id, "submitted_at": submitted_at})
        report_day = midnight(submitted_at, -1)
        resubmitted = [
            row
            for row in stored_trades
            if midnight(row["notification_date"]) == report_day
        ]
        rows = (
            _generate_trades(rng, report_day, 6)
            + resubmitted[rng.randrange(2) :]
            + resubmitted[:2]
        )
        rows += _generate_trades(
            rng, midnight(submitted_at, -rng.choice([2, 15])), rng.randrange(2)
        )
        if rng.random() < 0.3:
            rows.append({**rows[0], rng.choice(list(TRADE)): None})
            rows.append({**rows[1], "notification_date": None, "url": "u" * 2001})
            rows.append({**rows[2], "ticker": "\U0001d400" * 21})
        staged_trades += [{**row, "batch_id": batch_id} for row in rows]
    empty_batch_id = batches[0]["batch_id"]
    unlisted_batch = batches.pop()
    staged_trades += [{**stored_trades[0], "batch_id": unlisted_batch["batch_id"]}]
    return batches, [row for row in staged_trades if row["batch_id"] != empty_batch_id]


def _generate_listings(rng):
    trades = [
        row
        for n in range(9)
        for row in _generate_trades(rng, midnight(YEAR_END, n), 14)
    ]
    run_hours = [24 * days + hour for days in (1, 2, 4, 5, 6, 7, 8) for hour in (0, 9)]
    pages, rows = [], []
    for run_index, hours in enumerate(run_hours):
        fetched_at = YEAR_END + timedelta(hours=hours)
        recent_trades = [
            row for row in trades if abs(fetched_at - row["notification_date"]).days < 2
        ]
        for feed in (
            ["buy", "Buy"] if run_index == 2 else ["buy", "sale", "sale", "a/b c%"]
        ):
            page_trades = rng.choices(recent_trades, k=12)
            if run_index == 4:
                page_trades += [{**row, "ticker": "L" * 21} for row in recent_trades]
            content = {(10, "buy"): None, (12, "buy"): "", (0, "a/b c%"): None}.get(
                (run_index, feed), listing_html(page_trades).replace("\n", "\r\n")
            )
            metadata = {"feed": feed, "fetched_at": fetched_at}
            pages.append(
                {"snapshot_id": 1000 - len(pages), **metadata, "html": content}
            )
            rows += _generate_listing_rows(
                rng, {"listing_id": 1000 - len(pages), **metadata}, page_trades
            )
    return pages, rows + rng.sample(rows, 30)


def _generate_listing_rows(rng, metadata, trades):
    for index, record in enumerate(trades):
        cells = HEADER if index == 0 and rng.random() < 0.6 else to_cells(record)
        if rng.random() < 0.4:
            position = rng.choice(list(EDGE_CASE_CELLS))
            cells = [
                *cells[:position],
                rng.choice(EDGE_CASE_CELLS[position]),
                *cells[position + 1 :],
            ]
        padded_cells = [
            cell and f"\x85 {cell}\N{IDEOGRAPHIC SPACE}\t" for cell in cells
        ]
        cells = rng.choice(
            [cells] * 20 + [padded_cells, None, [], cells[:9], [*cells, "extra"]]
        )
        href = rng.choice([record["url"]] * 8 + [None, f" {record['url']}\xa0"])
        yield {**metadata, "row_index": index, "cells": cells, "href": href}
