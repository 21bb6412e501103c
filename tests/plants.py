"""Builders for small plant test datasets. All names, readings and malformed export lines are synthetic."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from loopwatch.config import DEFAULTS
from loopwatch.schemas import PLANT_TABLES, parse_column_types

LATEST_READING_TS = datetime(2025, 1, 27, 15, tzinfo=timezone.utc)
SHARED, SHARED_ID = DEFAULTS.shared_signal, 1
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def ago(**duration) -> datetime:
    return LATEST_READING_TS - timedelta(**duration)


def format_timestamp(ts: datetime) -> str:
    return f"{ts:%Y-%m-%d %H:%M:%S}"


def write(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all plant tables as Parquet. Row values must follow schema order; omitted tables are written empty."""
    for name in PLANT_TABLES:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _arrow_type(dtype))
        for name, dtype in parse_column_types(PLANT_TABLES[table]).items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _arrow_type(dtype: str) -> pa.DataType:
    return (
        pa.list_(_arrow_type(dtype[6:-1]))
        if dtype.startswith("array<")
        else _ARROW_TYPES[dtype]
    )


def make_signals(loop: str, first_id: int) -> list[tuple]:
    names = [f"{loop} - SP Int/Ext", f"{loop}\\MV", f"{loop}\\PV_IN", f"{loop}\\SP"]
    return list(enumerate(names, first_id))


def make_reading(
    signal_id: int | None, value: float | None, ts: datetime | None, **delay
) -> tuple:
    return (
        signal_id,
        value,
        ts,
        (ts or LATEST_READING_TS) + timedelta(**(delay or {"seconds": 5})),
    )


def make_loop_readings(
    first_id: int, timestamps: list[datetime], seed: int = 0
) -> list[tuple]:
    """Generate steady-state loop readings with occasional set point steps and noisy valve and process values."""
    rng = np.random.default_rng([first_id, seed])
    rows = []
    for index, ts in enumerate(timestamps):
        set_point = 20.0 + index // 40 % 2
        values = [
            float(index % 97 > 90),
            rng.normal(40, 1),
            rng.normal(set_point, 0.5),
            set_point,
        ]
        rows += [
            make_reading(signal_id, round(value, 2), ts)
            for signal_id, value in enumerate(values, first_id)
        ]
    return rows


def make_plant_load_readings(timestamps: list[datetime]) -> list[tuple]:
    rng = np.random.default_rng(1)
    return [
        make_reading(SHARED_ID, round(rng.normal(17.5, 0.3), 3), ts)
        for ts in timestamps
    ]


def make_model(
    loop: str, feature_names: tuple[str, ...] = DEFAULTS.feature_names, seed: int = 0
) -> tuple:
    """Build a saved model row with support vectors near a steady-state loop's features, so that its scores vary."""
    rng = np.random.default_rng([len(loop), seed])
    baselines = {
        "sp_int_ext": 0.0,
        "mv": 40.0,
        "pv_in": 20.5,
        "sp": 20.5,
        "shared": 17.5,
    }
    parts = [name.rsplit("_", 2) for name in feature_names]
    means = [
        baselines[role] if statistic in ("mean", "max", "min", "median") else 1.0
        for role, statistic, _ in parts
    ]
    vectors = (means + rng.normal(0, 0.4, (5, len(feature_names)))).tolist()
    return (
        loop,
        list(feature_names),
        means,
        [*vectors, vectors[0]],
        [1, 0.5, 1, 1, 0.25, 1],
        3.0,
        1 / len(feature_names),
        0.6,
    )


def make_steady_tables(
    n_timestamps: int, minutes: int = 5, loops: tuple[str, ...] = ("A1",)
) -> dict[str, list[tuple]]:
    """Build tables for registered loops, each with `n_timestamps` aligned samples and a training request covering them."""
    timestamps = [
        ago(minutes=minutes * index) for index in reversed(range(n_timestamps))
    ]
    ids = {loop: 10 * index for index, loop in enumerate(loops, 1)}
    return {
        "params": [
            (SHARED_ID, SHARED),
            *(row for loop in loops for row in make_signals(loop, ids[loop])),
        ],
        "params_calc": [(ids[loop], f"{loop}\\AS", "anomaly") for loop in loops],
        "inspections": make_plant_load_readings(timestamps)
        + [row for loop in loops for row in make_loop_readings(ids[loop], timestamps)],
        "training_requests": [
            (
                ids[loop],
                loop,
                format_timestamp(timestamps[0]),
                format_timestamp(timestamps[-1]),
            )
            for loop in loops
        ],
    }


EDGE_CASE_EXPORTS = {
    "A1.1.csv": [
        "Timestamp,Variable,Value",
        *(
            f"{1_736_000_000_000 + 600_000 * step},A1\\MV,{40 + step % 7}"
            for step in range(40)
        ),
        "",
        "1736000000000,A1/MV,+.5",
        f"1736000600000,{SHARED},1.75E+01",
        '1736000600001,"valve, 2"" wide",NaN',
        "1736000600002, A1\\SP ,1e999",
        "1736000600003,,3",
        "1736000600003,,3",
        "0,#not a comment,",
        '00000000000007,"""",5.',
    ],
    "B 2+%41.1.csv": [
        '"Value","Timestamp","Variable"',
        '"1","5","B\\"',
        '"","6","Δ"',
        '2,5,"𝔸"',
        "3,5,Ａ",
    ],
    "repeats.csv": [
        "Variable,Value,Timestamp",
        *("x,1.5,1", "x,1.50E+00,01", "x,,1", "x,2,1", "X,1,1", "#y,0,2", "#y,-0,2"),
    ],
    "only header.csv": ["Timestamp,Value,Variable"],
    "late header.csv": ["", "Timestamp,Variable,Value", "1,x,1"],
    "wrong header.csv": ["timestamp,Variable,Value", "1,x,1"],
    "twice.csv": ["Timestamp,Timestamp,Value", "1,1,1"],
    "broken.csv": [
        "Timestamp,Variable,Value",
        "1,x,1",
        "",
        "  ",
        "1,x",
        "1,x,1,5",
        '1,"x,1',
        '1,x"y,1',
        '1,"x"y,1',
        "1,x,Infinity",
        "1,x,nan",
        "1,x, 1",
        "1,x,1d",
        "-1,x,1",
        "١,x,1",
        "123456789012345,x,1",
        ",x,1",
        "Timestamp,Variable,Value",
    ],
}


def write_exports(
    output_dir: Path, exports: dict[str, list[str]], line_end: str = "\n"
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in exports.items():
        (output_dir / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables covering every data quality issue the jobs must handle, with rows exactly on each boundary they check."""
    boundaries = [
        ago(weeks=week, microseconds=offset) for week in (1, 4) for offset in (-1, 0, 1)
    ]
    boundaries += [
        ago(hours=12, microseconds=1),
        DEFAULTS.score_floor,
        DEFAULTS.score_floor + timedelta(minutes=5),
    ]
    timestamps = sorted(
        {*boundaries}
        | {ago(hours=11 * step) for step in range(66)}
        | {ago(minutes=30 * step) for step in range(90)}
        | {ago(seconds=30 * step) for step in range(50)}
    )[:-1]
    idle_timestamps = [ts for ts in timestamps if ago(hours=30) < ts < ago(hours=26)]
    readings = [
        *make_plant_load_readings(
            [ts for ts in timestamps[::2] if ts not in idle_timestamps]
        ),
        *(make_reading(2, -0.05, ts, minutes=20) for ts in idle_timestamps),
        *(make_reading(2, 17.25, ts, hours=2) for ts in timestamps[::14]),
        *make_loop_readings(10, timestamps),
        *make_loop_readings(10, timestamps[::9], seed=1),
        *make_loop_readings(
            20, [ts + timedelta(milliseconds=3) for ts in timestamps[60::2]]
        ),
        *make_loop_readings(30, timestamps[:110]),
        *make_loop_readings(40, timestamps[100::3]),
        *(
            make_reading(14, 21.5, ts, minutes=16 + 50 * (index % 30))
            for index, ts in enumerate(timestamps[::5])
        ),
        *(
            make_reading(15, 1.0, ts - timedelta(seconds=7), minutes=15)
            for ts in timestamps[::6]
        ),
        *(
            make_reading(11, value, ts)
            for value, ts in zip([None, NAN, INF, -INF] * 9, timestamps[::5])
        ),
        make_reading(12, NAN, ago(seconds=1)),
        make_reading(12, 20.0, ago(seconds=10), minutes=-20),
        make_reading(12, 20.0, None),
        make_reading(None, 1.0, ago(hours=1)),
        make_reading(None, None, None),
        make_reading(60, 1.0, ago(hours=12)),
        make_reading(61, 2.0, ago(hours=12, microseconds=1)),
        make_reading(
            62, 3.0, datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc), days=20_100
        ),
        make_reading(999, None, LATEST_READING_TS),
    ]
    rng = np.random.default_rng(2)
    scores = [
        *(
            (1, ts, round(rng.uniform(0, 1.2), 1))
            for index, ts in enumerate(timestamps[:-8])
            if index % 13 > 1
        ),
        *((2, ts, round(rng.uniform(0, 2), 1)) for ts in timestamps[40:150:2]),
        *((7, ts, 0.9) for ts in timestamps[100:130]),
        *(
            (1, ts, value)
            for ts, value in zip(timestamps[5::20], [NAN, None, INF, 5.0, 0.6] * 2)
        ),
        (3, timestamps[1], 0.1),
        (3, timestamps[1], 0.1),
        (4, ago(days=-3), None),
        (5, None, 1.0),
        (9, timestamps[7], 1.0),
        (None, timestamps[7], 1.0),
        (777, timestamps[7], 1.0),
    ]
    return {
        "inspections": readings + readings[::37],
        "params": [
            (SHARED_ID, SHARED),
            (2, SHARED),
            *make_signals("A1", 10),
            (14, "A1 PV/IN"),
            (15, "A1\\OUT"),
            *make_signals("A1B", 20),
            *make_signals("C_%", 30)[1:],
            *make_signals("𝔻é", 40),
            (60, ""),
            (61, None),
            (62, "near A1 and\nA1 " + "long " * 500),
            (63, "a1\\MV"),
            (64, "CX%\\MV"),
            (65, "A1\\MV"),
        ],
        "params_calc": [
            (1, "A1\\AS", "anomaly"),
            (2, "A1\\TRIAL\\AS", None),
            (3, "A1B\\AS", "anomaly"),
            (4, "C_%\\AS", "anomaly"),
            (5, "𝔻é\\AS", "anomaly"),
            (6, "JI900\\AS", "anomaly"),
            (7, "SILENT\\AS", "calc"),
            (8, "\\AS", "anomaly"),
            (9, "A1\\BIAS", "calc"),
            (10, "A1\\as", "anomaly"),
            (12, None, None),
        ],
        "saved_models": [
            make_model("A1"),
            make_model("A1B", DEFAULTS.feature_names[:18:-1]),
            make_model("C_%"),
            make_model("SILENT", DEFAULTS.feature_names[-20:]),
            make_model("UNTAGGED"),
        ],
        "inspections_calc": scores,
        "incoming_scores": [
            *(
                (tag, ts, value)
                for tag in (1, 2, 3, 5, 50)
                for ts in timestamps[::10]
                for value in (0.25, 0.5, NAN)
            ),
            *(
                (tag, ts, 1.0)
                for tag in (2, 50)
                for ts in (*boundaries, timestamps[40], timestamps[148], ago(days=-9))
            ),
            (None, LATEST_READING_TS, 1.0),
            (1, None, 1.0),
            (1, LATEST_READING_TS, INF),
        ],
        "training_requests": [
            (1, "A1", "2025-01-01", "2025-01-10"),
            (2, "A1", "2025-01-20 03:00:00-03:00", "2025-01-27 20:30:00+18:00"),
            (3, "A1", "2025-01-10", "2025-02-30"),
            (4, "𝔻é", "2025-01-26", "2025-01-27 14:59:00"),
            (5, "C_%", "2024-12-01", "2025-01-20"),
            (6, "NO DATA", "2024-01-01", "2024-01-02"),
            (
                7,
                "ONE ROW",
                format_timestamp(timestamps[0]),
                format_timestamp(timestamps[0]),
            ),
            (8, "A1B", "2025-01-20", "2025-01-10"),
            (9, None, "2025-01-01", "2025-01-02"),
            (10, "", None, ""),
            (11, "X", "2025-01-01\n", "2025-01-01 24:00:00"),
            (12, "X", "2025-01-01T00:00:00", "2025-01-01 00:00:60"),
            (13, "X", "2025-1-1", "2025-01-01 00:00:00+18:01"),
            (14, "X", "0000-01-01", " 2025-01-01"),
            (-1, "1B", "2025-01-26", "2025-01-27"),
        ],
        "backfill_requests": [
            (1, 1, "A1B"),
            (2, 1, "A1"),
            (3, 1, ""),
            (4, 500, "A1"),
            (5, 5, "𝔻é"),
            (6, None, "A1"),
            (7, 9, None),
            (8, 7, "UNTAGGED"),
        ],
        "export_lines": [
            (name, *line)
            for name, lines in EDGE_CASE_EXPORTS.items()
            for line in enumerate(lines, 1)
        ],
        "landed_readings": [
            *(
                ("A1\\MV", value, ts)
                for value in (1.0, 2.0, NAN)
                for ts in (timestamps[3], ago(seconds=3))
            ),
            ("A1\\PV_IN", 7.0, ago(seconds=1)),
            (SHARED, 1.0, idle_timestamps[0]),
            ("a1\\mv", 1.0, LATEST_READING_TS),
            (None, 1.0, LATEST_READING_TS),
            ("A1\\SP", None, LATEST_READING_TS),
            ("A1\\SP", 1.0, None),
        ],
    }
