"""Builders for small test tables. All companies, values and malformed lines are synthetic."""

import datetime as dt
import math
import random
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartercast.columns import FEATURES, MEASURES, METRICS
from quartercast.sources.tables import SCHEMAS, get_table_path

NAN, INF = math.nan, math.inf


def day(text: str) -> dt.date:
    """Parse a yyyy-MM-dd string into a date."""
    return dt.date.fromisoformat(text)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def append_table_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Atomically append rows to a table in ``data_dir`` as a single Parquet file."""
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[table_name]), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def period(date: str | None, *measures: float | None) -> dict:
    """Build a scenario period from a date and values in ``MEASURES`` order."""
    return {"date": date, **dict(zip(MEASURES, measures, strict=True))}


_HOT_SYMBOL = "HOT"
_SYMBOLS = [
    *(
        "AAA",
        "aaa",
        "AAA ",
        " AAA",
        "",
        "*",
        "O'HARE",
        "A\\B",
        "${x}",
        "X" * 20,
        "X" * 21,
    ),
    *("\N{LATIN CAPITAL LETTER E WITH ACUTE}", "E\N{COMBINING ACUTE ACCENT}"),
    *("\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{ROCKET}" * 20, _HOT_SYMBOL),
]
_QUARTER_ENDS = ("03-31", "06-30", "09-30", "12-31")
_COMMON_DATES = [
    day(f"{year}-{end}") for year in range(2020, 2025) for end in _QUARTER_ENDS
]
_EDGE_CASE_DATES = [
    day(text)
    for text in (
        "1970-01-01",
        "2020-02-29",
        "2021-02-28",
        "2024-02-29",
        "2022-03-01",
        "2023-03-30",
    )
]
_EDGE_CASE_DOUBLES = [
    None,
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    0.12345,
    1.005,
    999999.99995,
    -999999.9999,
]
_EDGE_CASE_INCOMES = [None, 0, 2**63 - 1, 2**63 - 2, 2**53 + 1, -(2**63)]


class EdgeCaseTableGenerator:
    """Generates random tables with a high rate of the data quality issues that feeds can have.

    One hot (symbol, date) key holds about a third of the EPS history and published report rows.
    """

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def build(self) -> dict[str, list[tuple]]:
        """Generate rows for every input table, keyed by table name."""
        return {name: getattr(self, f"_{name}")() for name in SCHEMAS}

    def _mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.08):
        return (
            self._random.choice(edge_cases)
            if self._random.random() < edge_case_rate
            else default
        )

    def _symbol(self) -> str | None:
        return self._mostly(
            self._random.choice([*_SYMBOLS, *[_HOT_SYMBOL] * 6]), [None, "NOBODY"]
        )

    def _key(self, hot_key_rate: float, missing: Sequence = (None,)) -> tuple:
        if self._random.random() < hot_key_rate:
            return _HOT_SYMBOL, day("2023-06-30")
        symbol = self._mostly(self._random.choice(_SYMBOLS), [*missing, "RARE"], 0.01)
        return symbol, self._mostly(
            self._random.choice(_COMMON_DATES), [*missing, *_EDGE_CASE_DATES]
        )

    def _eps(self) -> float | None:
        return self._mostly(self._random.randint(-4, 12) / 4, _EDGE_CASE_DOUBLES, 0.15)

    def _amount(self) -> float | None:
        return self._mostly(self._random.randint(-2, 9) * 100.0, _EDGE_CASE_DOUBLES)

    def _income(self) -> int | None:
        return self._mostly(
            self._random.choice([-50, 99, 100, 101, 400]), _EDGE_CASE_INCOMES
        )

    def _instant(self) -> dt.datetime:
        boundary_date = self._random.choice(
            ["2024-07-01", "2024-12-30", "2023-03-26", "2025-03-09"]
        )
        boundary_date = self._mostly(boundary_date, ["2025-06-01"], 0.004)
        offset = self._random.choice(
            [0, 0, -1, 1, self._random.randint(-(10**12), 10**12)]
        )
        return dt.datetime.fromisoformat(boundary_date) + dt.timedelta(
            microseconds=offset
        )

    def _redelivered(self, rows: list[tuple]) -> list[tuple]:
        rows = [*rows, *self._random.sample(rows, len(rows) // 10), *[rows[0]] * 40]
        self._random.shuffle(rows)
        return rows

    def _eps_history(self) -> list[tuple]:
        return self._redelivered(
            [
                (n, *self._key(1 / 3), self._eps(), self._eps(), self._instant())
                for n in range(1500)
            ]
        )

    def _income_statement(self) -> list[tuple]:
        def make_row(row_id: int) -> tuple:
            period_type = self._mostly(
                "Quarter", ["Year", "Year", "Year", "quarter", None], 0.3
            )
            measures = self._amount(), self._income(), self._amount(), self._amount()
            return row_id, *self._key(0.01), period_type, *measures, self._instant()

        return self._redelivered([make_row(row_id) for row_id in range(1200)])

    def _published_report(self) -> list[tuple]:
        def make_row(row_id: int) -> tuple:
            stored_eps = [
                self._mostly(self._random.randint(-3, 9), [None]) for _ in range(2)
            ]
            amounts = self._amount(), self._amount(), self._amount()
            key = self._key(1 / 3, missing=())
            return (
                row_id,
                *key,
                *stored_eps,
                self._income(),
                *amounts,
                self._eps(),
                self._eps(),
            )

        return [make_row(row_id) for row_id in self._random.sample(range(10**6), 700)]

    def _scenarios(self) -> list[tuple]:
        bad_dates = [
            None,
            "2025-02-29",
            "2025-3-31",
            "2025-03-31\n",
            "0000-01-01",
            "2023-06-01",
        ]

        def make_period() -> dict | None:
            date = str(day("2024-12-20") + dt.timedelta(self._random.randrange(150)))
            measures = [
                self._mostly(
                    self._random.randint(-3, 9) * scale, _EDGE_CASE_DOUBLES, 0.03
                )
                for scale in (0.25, 50.45, 100.0, 100.0, 100.0)
            ]
            measures[1] = self._mostly(measures[1], [2.0**63, -(2.0**63), 1e300], 0.03)
            return self._mostly(
                period(self._mostly(date, bad_dates, 0.06), *measures), [None], 0.01
            )

        def make_row(row_id: int) -> tuple:
            periods = [make_period() for _ in range(self._random.randint(1, 5))]
            stale_periods = [period("2023-06-15", 1.0, 1.0, 1.0, 1.0, 1.0)]
            periods = self._mostly(
                periods, [None, [], stale_periods, stale_periods], 0.2
            )
            return row_id, self._symbol(), periods, self._instant()

        return self._redelivered([make_row(row_id) for row_id in range(200)])

    def _list_of(self, make_element) -> list | None:
        return self._mostly(
            [make_element() for _ in range(self._random.randrange(6))], [None]
        )

    def _view_requests(self) -> list[tuple]:
        def make_row(row_id: int) -> tuple:
            page = self._random.choice(
                ["history", "metrics", "forecast", "History", None]
            )
            dates = self._list_of(lambda: self._key(0.3)[1])
            return row_id, page, self._symbol(), dates, self._instant()

        return self._redelivered([make_row(row_id) for row_id in range(70)])

    def _compare_requests(self) -> list[tuple]:
        def make_row(row_id: int) -> tuple:
            metric = self._random.choice([*METRICS, None, "sales"])
            return row_id, self._list_of(self._symbol), metric, self._instant()

        return self._redelivered([make_row(row_id) for row_id in range(60)])

    def _model_nodes(self) -> list[tuple]:
        fixed_thresholds = {"date_ts": 1.68e9, "year": 2022.0}

        def build_subtree(slot: int) -> list[tuple]:
            value = self._random.uniform(-1, 1)
            if slot >= 64 or self._random.random() < 0.2:
                return [(slot, "leaf", 0.0, value)]
            company_feature = f"company={self._random.choice(_SYMBOLS)}"
            feature = self._mostly(
                self._random.choice(FEATURES), [company_feature], 0.3
            )
            threshold = fixed_thresholds.get(
                feature, self._random.choice([-0.5, 0.0, 0.5, 0.5, 1.0, 100.0])
            )
            return [
                (slot, feature, threshold, value),
                *build_subtree(2 * slot),
                *build_subtree(2 * slot + 1),
            ]

        trees = {
            1: build_subtree(1),
            2: [(1, "leaf", 0.0, 0.3)],
            **{n: build_subtree(1) for n in (4, 5, 9, 10)},
        }
        nodes = [
            (tree_id, *node, 1 / tree_id)
            for tree_id, tree in trees.items()
            for node in tree
        ]
        self._random.shuffle(nodes)
        return [(node_id, *node) for node_id, node in enumerate(nodes)]

    def _csv_lines(self) -> list[tuple]:
        income_header = "act_symbol,date,period,sales,net_income,average_shares"
        files = [
            ("plain", "eps_history", "act_symbol,date,reported,estimate", 300),
            (
                "marked",
                "eps_history",
                '\N{BYTE ORDER MARK}"estimate",remark,date,act_symbol',
                60,
            ),
            ("twice", "eps_history", "act_symbol,reported,reported,sales,Date", 60),
            ("header only", "eps_history", "act_symbol,date", 0),
            ("no header", "eps_history", None, 5),
            ("empty header", "eps_history", "", 5),
            ("broken header", "income_statement", 'act_symbol,"date', 5),
            (
                "income",
                "income_statement",
                f"{income_header},income_from_continuing_operations",
                200,
            ),
            ("short", "income_statement", f"reported,{income_header}", 3),
            ("other feed", "dividends", "act_symbol,net_income,date", 4),
        ]
        lines = []
        for file_name, feed, header, num_rows in files:
            if header is not None:
                lines.append((file_name, feed, 1, header))
            columns = (header or "act_symbol").split(",")
            lines += [
                (file_name, feed, n + 2, self._csv_line(columns))
                for n in range(num_rows)
            ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def _csv_line(self, columns: list[str]) -> str:
        valid_values = {
            "act_symbol": ["AAA", '"B,B"', " c ", '"say ""hi"""', '""""'],
            "date": ["2024-02-29", '"2023-12-31"'],
            "net_income": ["12", "-0", "+007", "9223372036854775807", "2147483648"],
            "remark": ['"' + 'long, ""quoted"" ' * 3000 + '"', "plain"],
        }
        numbers = ["1.5", "-2", ".5", "5.", "1e3", "+1.25E-2", "NaN", '"0.25"']
        bad_values = [
            *(
                "",
                '""',
                " 1",
                "1 ",
                "n/a",
                "(0.12)",
                '"1,234"',
                "1d",
                "0x1F",
                "nan",
                "Infinity",
            ),
            *(
                "2023-02-29",
                "2023-1-5",
                "9223372036854775808",
                "1.0",
                '"open',
                'a"b',
                '"a"b',
                ",",
            ),
            "\N{ARABIC-INDIC DIGIT ONE}",
        ]
        fields = [
            self._mostly(self._random.choice(valid_values.get(c, numbers)), bad_values)
            for c in columns
        ]
        return self._mostly(
            ",".join(fields), ["", ",".join(columns), ",".join(fields[1:])]
        )
