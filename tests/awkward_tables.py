"""Generate input tables covering the edge cases their schemas allow.

All data is synthetic, including the corrupted text. Values are drawn from short lists, so ties are
common, and are skewed so that the first value of each list fills about a third of the rows.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from playtally.schemas import (
    CSV_HEADER,
    LISTING_SCHEMA,
    SALE_RECORD_SCHEMA,
    SALES_COLUMNS,
)

NULL_MARKERS = [None, "", "N/A", "NA", "null", "None", "nan"]

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = ["n/a", "Unknown", " ", "Café", "Café", "￿", "\U0001f3ae"]

GENRES = ["Tactics", "tactics", "Tactics ", "Kart", "Kart", "Tümü", "Rhythm"]
PLATFORMS = ["Orb", "orb", "4100", "Cube", "Cube2"]
PUBLISHERS = ["Fern Works", "Moss, Ltd.", *[f"Studio {n}" for n in range(14)]]
TITLES = [
    "Paper Regatta",
    'He said "go", twice',
    '"Quoted"',
    "Back\\slash\\",
    '\\",',
    "  padded  ",
    "#1 Hit",
    "紙のレガッタ",
    "long " * 600,
    *[f"Game {n}" for n in range(25)],
]
YEARS = [
    "2006",
    "2007",
    "2008",
    "2012",
    "1999",
    "2006.0",
    "2006.7",
    " 2007",
    "2012 ",
    "2.008e3",
]
BAD_YEARS = [
    "TBA",
    "2007-08",
    "2006d",
    "0x7d6",
    "NaN",
    "Infinity",
    "99999999999",
    "２００６",
]
SALES = [
    0.25,
    0.1,
    0.2,
    0.3,
    0.0,
    -0.0,
    -0.5,
    1.0,
    2.675,
    3.0,
    0.125,
    12.5,
    1234.56,
    0.0001234,
]
BAD_SALES = [None, math.nan, math.inf, -math.inf]
BAD_NUMBER_CELLS = ["0,35", "N/A", "NaN", "nan", "1e999", "1f", "5.", ".5", "+7", "-"]
PREDICTED_SALES = [0.25, 0.5, 0.49999, 2.25, 3.0, -0.1, -1.0, 2.675, 1.0, 0.3]
BAD_TIMES = [
    None,
    "",
    "2025-02-30 10:00:00",
    "03/25/2025 10:00:05",
    "2025-03-25 10:00",
    "2025-03-25 24:00:00",
    "2025-03-25 10:00:60",
    "2025-03-25T10:00:00",
    " 2025-03-25 10:00:00",
    "2025-03-25 10:00:00.5",
    "2025-3-25 10:00:00",
]

# Covers midnight, the daylight saving gap, and both sides of 10 and 31 March.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 30, 23, 58),
    datetime(2025, 3, 30, 1, 58),
    datetime(2025, 3, 30, 2, 57),
    datetime(2025, 3, 9, 23, 57),
    datetime(2025, 4, 2, 12),
    datetime(1969, 12, 31, 23, 57),
]
OFFSETS = [0, 5, 59, 60, 120, 181, 241, 302, 303, 600]


def generate_edge_case_tables(seed=7, learnable=False):
    """Generate rows for all six input tables. If ``learnable``, sales depend on model features."""
    generator = _LearnableTableGenerator(seed) if learnable else _TableGenerator(seed)
    tables = {
        "game_history": [generator.listing(rank) for rank in generator.ranks],
        "history_csv": [
            {"line_no": 2 * n, "line_text": generator.export_line()} for n in range(600)
        ],
        "sale_feed": generator.feed(),
        "feed_files": generator.files(),
        "prediction_log": generator.predictions(),
    }
    return {
        **tables,
        "scored_feed": generator.traced(tables["prediction_log"], tables["sale_feed"]),
    }


class _TableGenerator(random.Random):
    odd_number_cells = (*BAD_NUMBER_CELLS, "9" * 25)

    def __init__(self, seed):
        super().__init__(seed)
        self.ranks = [*self.sample(range(-50, 2000), 700), 2**40, 2**40 + 7]

    def pick(self, values, edge_cases=(), edge_case_rate=0.12):
        if edge_cases and self.random() < edge_case_rate:
            return self.choice(edge_cases)
        return values[0] if self.random() < 0.3 else self.choice(values)

    def time(self):
        timestamp = self.pick(BASE_TIMESTAMPS) + timedelta(seconds=self.choice(OFFSETS))
        return self.pick([timestamp.isoformat(" ")], BAD_TIMES)

    def listing(self, rank):
        return {
            "game_rank": rank,
            "game_name": self.pick(
                TITLES, [*NULL_MARKERS, *EDGE_CASE_STRINGS, "two\r\nlines"]
            ),
            "platform": self.pick(PLATFORMS, NULL_MARKERS + EDGE_CASE_STRINGS),
            "release_year": self.pick(YEARS, NULL_MARKERS + BAD_YEARS),
            "genre": self.pick(GENRES, NULL_MARKERS + EDGE_CASE_STRINGS),
            "publisher": self.pick(PUBLISHERS, NULL_MARKERS + EDGE_CASE_STRINGS),
            **{name: self.pick(SALES, BAD_SALES) for name in SALES_COLUMNS},
        }

    def record(self):
        rank = self.pick(self.ranks[:200], [None, 5000, 5001, 2**41])
        record = self.listing(rank)
        record["release_year"] = self.pick([2006, 2007, 2012, 2025], [None], 0.05)
        record["publisher"] = self.pick([record["publisher"]], ["Newcomer"])
        return {**record, "transaction_time": self.time()}

    def arrival(self):
        delay = self.choice([0, 5, 5.000001, 0.25, 130, 7200.5])
        return self.pick(BASE_TIMESTAMPS[:5]) + timedelta(seconds=delay)

    def feed(self):
        records = [self.record() for _ in range(700)]
        return [
            {
                "file_id": file_id,
                "line_no": line_no,
                "arrived_at": arrived_at,
                **self.pick(records),
            }
            for file_id, arrived_at in enumerate(self.arrival() for _ in range(130))
            for line_no in range(2, 12)
        ]

    def predictions(self):
        prediction_pool = [
            {
                "game_name": self.pick(TITLES, NULL_MARKERS + EDGE_CASE_STRINGS),
                "platform": self.pick(PLATFORMS, EDGE_CASE_STRINGS),
                "genre": self.pick(GENRES, [*EDGE_CASE_STRINGS, "Opera", ""]),
                "real_sales": self.pick(SALES, BAD_SALES),
                "ai_prediction": self.pick(PREDICTED_SALES, BAD_SALES[1:], 0.03),
                "transaction_time": self.time(),
            }
            for _ in range(700)
        ]
        prediction_pool[0].update(
            real_sales=0.25, ai_prediction=0.5, transaction_time=str(BASE_TIMESTAMPS[0])
        )
        return [self.pick(prediction_pool) for _ in range(1200)]

    def traced(self, predictions, feed):
        unmatched_record = {
            "file_id": 999,
            "line_no": 2,
            "arrived_at": BASE_TIMESTAMPS[0],
        }
        rows = []
        for prediction in predictions:
            record = self.pick(feed, [unmatched_record], 0.02)
            latency = timedelta(
                seconds=self.choice([-3, 0, 0.5, 5, 5.000001, 120, 180, 3600, 90_000])
            )
            lineage = {"file_id": record["file_id"], "line_no": record["line_no"]}
            rows.append(
                {**lineage, "scored_at": record["arrived_at"] + latency, **prediction}
            )
        return rows

    def line(self, values):
        cells = [
            "" if value is None else str(value).replace("\r\n", " ") for value in values
        ]
        for column_index in (0, 3, 6, 10):
            cells[column_index] = self.pick(
                [cells[column_index]], self.odd_number_cells, 0.05
            )
        cells = self.pick([cells], [cells[:4], cells[:-1], [*cells, "extra"]])
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL], [csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(cells)
        return self.pick([buffer.getvalue()], ["", " ", ",", "Rank"], 0.04)

    def export_line(self):
        listing = self.listing(self.pick(self.ranks))
        line = self.line([listing[name] for name in LISTING_SCHEMA.names])
        return self.pick([line], [",".join(CSV_HEADER[:-1])], 0.02)

    def file_text(self):
        header = ",".join(CSV_HEADER)
        records = [self.record() for _ in range(self.randrange(6))]
        lines = [self.pick([header], [header.lower(), header + ",", ""])]
        lines += [
            self.line([record[name] for name in SALE_RECORD_SCHEMA.names])
            for record in records
        ]
        newline = self.choice(["\n", "\r\n"])
        return self.pick(
            [newline.join(lines) + newline], ["", newline, newline.join(lines)]
        )

    def files(self):
        texts = [self.file_text() for _ in range(120)]
        return [
            {
                "file_id": file_id,
                "file_name": f"batch_{self.pick(range(60))}.csv",
                "arrived_at": self.arrival(),
                "file_text": self.pick(texts),
            }
            for file_id in self.sample(range(1000), 200)
        ]


class _LearnableTableGenerator(_TableGenerator):
    odd_number_cells = BAD_NUMBER_CELLS

    def listing(self, rank):
        listing = super().listing(rank)
        sales = (
            1
            + 6 * (listing["genre"] == "Kart")
            + 2 * (listing["publisher"] == "Fern Works")
        )
        noisy_sales = round(sales + self.gauss(0, 0.4), 2)
        return {**listing, "global_sales": self.pick([noisy_sales], BAD_SALES)}
