"""Random synthetic hospital data with frequent data quality problems of every kind.

Keys are drawn from small ranges, producing collisions, duplicates and circular references. Values are often
null, blank, padded, malformed or extreme. Only each table's own row numbers and IDs are always valid.
"""

import random
from datetime import date

import pyarrow as pa

_RECEIPTS = 60
_ENCOUNTERS = 40
_SETTLEMENTS = 60
_LINES = 400
_BILLS = 160

_DAYS = (
    "20241231",
    "20250101",
    "20250228",
    "20250309",
    "20250331",
    "20250401",
    "20250630",
    "20250701",
)
_TIMES_OF_DAY = ("", "00:00:00", "02:30:00", "23:59:59")
_EDGE_CASE_TIMESTAMPS = (
    *(
        "",
        "  ",
        "2025",
        "20250229",
        "2025030924:00:00",
        "2025030902:30",
        "2025-03-09 02:30:00",
        " 20250309",
    ),
    *(
        "00000101",
        "00010101",
        "15821010",
        "99991231",
        "2025030902:30:00\n",
        "２０２５０３０９",
        "unknown",
    ),
)
_ARRIVAL_DATES = (
    *[date(2025, 3, 31)] * 8,
    date(2025, 4, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 7, 15),
)
_TEXTS = (
    "a",
    "a ",
    "A",
    "b",
    "O'Neil",
    "𠮷田",
    "ｚ",
    "",
    " ",
    "a　",
    "7",
    "38+2",
    "1234567890",
    "长" * 300,
)
_NUMBERS = (
    "0",
    "1",
    "2",
    "3",
    "-1",
    "0.01",
    "0.05",
    "2.5",
    "10",
    "33.33",
    "-7.77",
    "99999999",
)
