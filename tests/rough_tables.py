"""Generators for small tables that are far dirtier than real data, with a third of the rows on one hot key.

All data is synthetic, and the malformed text is intentional.
"""

import csv
import io
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from hazeline.schemas import HISTORY_CSV_SCHEMA, LAKE_NUMERIC_COLUMNS
from tests.builders import (
    VALID_BODY,
    VALID_FIELDS,
    HISTORY_SCHEMA,
    RESPONSES_SCHEMA,
    time_at,
    make_response_body,
    make_payload,
)

EDGE_CASE_NAMES = (
    "All",
    "",
    "arden",
    " Arden",
    "Zürich",
    "Zürich",
    'Fort "A", B',
    "～",
    "\U0001f327",
    "7 Hills",
)
NON_FINITE = (math.nan, math.inf, -math.inf)
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "31/03/2026 22:00",
    "2026-02-30T10:00:00+00:00",
    "2026-03-31 22:00:00",
    "2026-03-31",
)
INVALID_MINUTE_TIMESTAMPS = (
    None,
    "soon",
    "2025-02-30 10:00",
    "2025-1-5 10:00",
    "2025-01-05 10:00:00",
    "2025-01-05 24:00",
)
INVALID_PAYLOADS = (
    None,
    b"",
    b"null",
    b"12",
    b"[%s]" % make_payload(),
    make_payload()[:-9],
    make_payload() + b"x",
    b'{"city":"\xff"}',
)
INVALID_NUMBERS = (
    None,
    "12",
    "NaN",
    True,
    [1],
    {"a": 1},
    40.5,
    1013.0,
    2**40,
    *NON_FINITE,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


class _RandomDataGenerator(Random):
    def spoil(self, value, replacements, probability: float = 0.08):
        return self.choice(replacements) if self.random() < probability else value

    def name(self) -> str:
        rare_name = f"Hamlet {self.randrange(30)}"
        return (
            "Arden"
            if self.random() < 0.35
            else self.spoil(self.choice(EDGE_CASE_NAMES), [rare_name], 0.15)
        )

    def moment(self) -> datetime:
        """Return a timestamp from one of a few bursts, quantized so that ties and boundary values are common."""
        minutes = self.choice((0, 9, 44, 58, 115))
        seconds = 15 * self.randrange(20)
        return time_at(
            minutes=minutes, seconds=seconds, microseconds=self.spoil(0, (1, 250_000))
        )

    def instant_text(self, timestamp: datetime) -> str | None:
        with_offset = (
            timestamp + timedelta(hours=5, minutes=30)
        ).isoformat() + "+05:30"
        return self.spoil(
            self.choice(
                (timestamp.isoformat() + self.choice(("+00:00", "Z", "")), with_offset)
            ),
            INVALID_TIMESTAMPS,
        )


def _generate_responses(rng: _RandomDataGenerator) -> list[dict]:
    def generate_response() -> tuple[int | None, str | None]:
        main = {
            "temp": rng.gauss(20, 1),
            "humidity": "55.5",
            "pressure": rng.choice((1013.9, "998", -0.5)),
        }
        invalid_values = (None, "n/a", "1e999", True, [1], math.nan)
        main = {
            name: rng.spoil(value, invalid_values, 0.03) for name, value in main.items()
        }
        weather = rng.spoil(
            [{"main": "Haze"}, {"main": 1}], ([], [{"main": 3}], [{}], None, "Haze")
        )
        body = rng.spoil(
            make_response_body(main=main, weather=weather),
            (
                make_response_body()[:-5],
                "<html>",
                make_response_body(rng.choice(list(VALID_BODY))),
            ),
        )
        return rng.spoil((rng.spoil(200, (399, 400, 503)), body), [(None, None)])

    return [
        dict(
            zip(
                RESPONSES_SCHEMA, (None, rng.name(), rng.moment(), *generate_response())
            )
        )
        for _ in range(300)
    ]


def _generate_messages(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(700):
        arrived_at = rng.moment()
        sent_at = arrived_at - timedelta(minutes=rng.spoil(0, (-3, 5, 10, 15, 70), 0.3))
        fields = {
            "city": rng.spoil(rng.name(), (None, 12, True, ["x"])),
            "timestamp": rng.instant_text(sent_at),
        }
        fields.update(
            temperature=rng.gauss(20, 1),
            humidity=rng.uniform(0, 110),
            weather=rng.spoil("1", (None, 1)),
        )
        for name in ("latitude", "temperature", "pressure", "cloud", "hour"):
            fields[name] = rng.spoil(
                fields.get(name, VALID_FIELDS[name]), INVALID_NUMBERS, 0.02
            )
        missing_fields = rng.spoil((), [(name,) for name in VALID_FIELDS], 0.04)
        rows.append(
            {
                "arrived_at": arrived_at,
                "payload": rng.spoil(
                    make_payload(*missing_fields, **fields), INVALID_PAYLOADS, 0.05
                ),
            }
        )
    return rows + rows[:20]


def _generate_lake_events(rng: _RandomDataGenerator, version: int) -> list[dict]:
    rows = []
    for _ in range(1000):
        numeric_values = {name: rng.gauss(20, 1) for name in LAKE_NUMERIC_COLUMNS}
        invalid_values = (*NON_FINITE, None) if version == 3 else NON_FINITE
        row = {
            name: rng.spoil(value, invalid_values, 0.15)
            for name, value in numeric_values.items()
        }
        row["predicted_pm2_5"] = rng.spoil(
            rng.uniform(0, 50), (0.0, 15.0, 35.0, *NON_FINITE), 0.2
        )
        row["city"] = rng.spoil(rng.name(), [None])
        row["event_time"] = (
            rng.instant_text(rng.moment())
            if version == 3
            else rng.spoil(rng.moment(), [None])
        )
        row["buffer_status"] = rng.spoil(
            "Active LSTM Drift Inference", ["Buffering Sequence (3/10)"], 0.3
        )
        rows.append(row)
    return rows


def _generate_history(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(800):
        timestamp = datetime(2025, 1, 1) + timedelta(
            days=rng.randrange(200), hours=rng.choice((2, 14)), minutes=30
        )
        row = {
            name: round(rng.gauss(10, 15), 1)
            for name, sql_type in HISTORY_SCHEMA.items()
            if sql_type == "double"
        }
        row["air_quality_pm2_5"] = (
            abs(row["temperature_celsius"]) + timestamp.month + rng.random()
        )
        row = {
            name: rng.spoil(value, (None, 900.0, *NON_FINITE), 0.02)
            for name, value in row.items()
        }
        row.update(
            {
                name: rng.spoil(rng.name(), [None])
                for name in ("country", "location_name", "condition_text")
            }
        )
        row.update(
            {
                name: rng.spoil(5 * rng.randrange(22), [None], 0.02)
                for name in ("humidity", "cloud")
            }
        )
        rows.append(
            {
                **row,
                "last_updated": rng.spoil(
                    f"{timestamp:%Y-%m-%d %H:%M}", INVALID_MINUTE_TIMESTAMPS, 0.04
                ),
            }
        )
    return rows + rows[:20]


def _generate_csv_lines(rng: _RandomDataGenerator) -> list[dict]:
    def format_csv_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def make_dirty_record(row: dict) -> str:
        row = dict(
            row,
            uv_index=rng.spoil(row["uv_index"], ["high"]),
            cloud=rng.spoil(row["cloud"], [2**33], 0.01),
        )
        fields = [*(row[name] for name in list(HISTORY_SCHEMA)[1:]), None]
        return format_csv_line(
            rng.spoil(fields, ([], fields[:7], [*fields, "surplus"]))
        )

    records = [make_dirty_record(row) for row in _generate_history(rng)]
    return [
        {"file_name": f"{file_no}.csv", "line_no": line_no, "line_text": text}
        for file_no in range(2)
        for line_no, text in enumerate(
            [format_csv_line(list(HISTORY_CSV_SCHEMA)), *records[file_no::2]], start=1
        )
    ]


def _write_table(
    output_dir: Path, name: str, column_types: dict, rows: list[dict]
) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in column_types.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")
