"""A small dataset of edge cases covering everything the table schemas allow.

All data is synthetic, including the deliberately malformed CSV text. Values are sampled from short
lists so that ties, duplicates and conflicts are common.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsync.schemas import EMBEDDING_DIM
from tabsync.sources.dataset import TABLE_SCHEMAS

type Table = list[dict[str, Any]]

MEMBER_IDS = [
    "7",
    "07",
    " 7",
    "7 ",
    "",
    " ",
    "a",
    "A",
    "é",
    "😀",
    "\uffee",
    "k\0",
    *map(str, range(10, 30)),
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "Ünï",
    "it's",
    'say "hi"',
    "two\nlines",
    "100%s {x}",
    "back\\slash",
    "😀",
]
TABLES = [f"t{i}" for i in range(14)]
COLUMNS = ["id", "name", "age", "größe", "a b", "x.y", "paid_on"]
TYPES = ["int", "bigint", "varchar"]

# The first and last dates are DST transitions in New York: the first skips the 02:00 hour, the last repeats an hour.
DAYS = [
    datetime(2025, 3, 9),
    datetime(2025, 4, 1),
    datetime(2025, 5, 1),
    datetime(2025, 6, 1),
    datetime(2025, 11, 2),
]

# CSV headers for each file path, in delivery order.
FEEDS = {
    "/landing/crm/member_contacts.csv": ["member_id,email", 'Town,"Member_ID",Age'],
    "/landing/freight/parcels.csv": [
        "parcel_no,town",
        "TOWN,Parcel_No,extra",
        "a,A",
        "parcel_no,handling_note",
    ],
    "/in/steady.csv": ["id,n,note", "NOTE,ID,N", None, '"id","n","note"'],
    "/in/drifting.csv": [
        "id,n,flag",
        "id,flag",
        "n,flag",
        "id,n,flag,ratio",
        "id,mixed,void",
    ],
    "/in/names.csv": ['id,a b,x.y,order,`q`,"c,d",größe,"l\nf"'] * 2,
    "/in/narrow.csv": ["n,id"],
    "/in/single.csv": ["id", "id"],
    "/in/broken.csv": ["id,n", '"id,n', "id,,n", ""],
    "/in/hollow.csv": ["id,void", "id,void"],
}
CURSORS = {
    "member_updates": "updated_at",
    "stock_counts": " Unit_Cost",
    "member_contacts": "age",
    "steady": "n",
    "narrow": "lacking",
    "single": "id",
    "hollow": "void",
    "names": "a b",
    "drifting": " ",
}
CELLS = {
    "id": ["1", "01", '"1"', "2", "3", "4", "5", "6", "", "NA"],
    "member_id": ["7", "07", '" 7"', "new", "", "null", "a"],
    "n": [
        "1",
        "23",
        "-0",
        "+5",
        "9223372036854775807",
        "-9223372036854775808",
        "0" * 30 + "7",
        '""',
    ],
    "age": ["41", "7", "NaN"],
    "flag": ["true", "FALSE", '"True"', "N/A"],
    "ratio": ["1.", ".5", "1e400", "-2E-3", "9223372036854775808"],
    "mixed": ["1", "1d", "yes", "inf", " 1", '"1\n"', "١", ".", "1e"],
    "void": ["", "<NA>", '"NULL"'],
}
FREE_TEXT_CELLS = [
    "plain",
    "",
    " NA",
    "na",
    '5" nail',
    'a""b',
    '"a ""b"", c"',
    '"two\nlines"',
    '"\n,\r\n"',
    "back\\",
    "nul\0",
    "😀",
    '""""',
    '"' + 'long "" ' * 3000 + '"',
]


class _DataGenerator(random.Random):
    def time(self, nullable: bool = True) -> datetime | None:
        if nullable and self.random() < 0.08:
            return None
        minutes = self.choice([0, 0, 90, 150, 180, 1440])
        microseconds = self.choice([0, 0, 1, 500_000])
        return self.choice(DAYS) + timedelta(minutes=minutes, microseconds=microseconds)

    def rows(self, count: int, id_column: str, **choices: list) -> Table:
        ids = self.sample(range(-5, 3 * count), count)
        return [
            {
                id_column: id_,
                **{name: self.choice(values) for name, values in choices.items()},
            }
            for id_ in ids
        ]

    def times(self, nullable: bool = True) -> list[datetime | None]:
        return [self.time(nullable) for _ in range(60)]

    def form_fields(self) -> dict[str, list]:
        table_names = [None, "", " ", " T1 ", *TABLES, *(f"u{i}" for i in range(40))]
        return {
            "source_system": [None, "CSV", "mysql", "MYSQL", "MYSQL", "FTP", " CSV"],
            "source_database": [None, "", "db1", "db1", "db2"],
            "source_schema": [None, "s"],
            "source_table": table_names + TABLES,
            "file_path": [None, " ", "/a.csv", "/b.csv"],
            "target_database": [None, "", "d"],
            "target_schema": [None, "etl_data", "etl_data", " ETL_data"],
            "target_table": table_names,
            "primary_key": [None, "", "id", " ID ", "id,name", "name, id,id", "größe"],
            "load_type": [None, "FULL", "INCREMENTAL"],
        }

    def configs(self) -> Table:
        loads = [
            (
                "csv",
                None,
                "member_contacts",
                "/landing/crm/member_contacts.csv",
                "member_target",
                "MEMBER_ID",
            ),
            ("MYSQL", "crm", "member_updates", None, " Member_Target", "member_id"),
            ("mysql", "crm", "stock_counts", None, "stock", "article_no, depot_no"),
            ("MYSQL", "CRM", "stock_counts", None, "stock", "count_id"),
            ("CSV", None, "steady", "/in/steady.csv", "shared", "id,n"),
            ("CSV", None, "steady", "/in/steady.csv", "SHARED", "n, id, N"),
            ("CSV", None, "narrow", "/in/narrow.csv", "shared", "n,id"),
            ("CSV", None, "steady", "/in/narrow.csv", "other", "id"),
            ("CSV", None, "narrow", "/in/narrow.csv", "shared", "id"),
            ("CSV", None, "drifting", "/in/drifting.csv", "drifting", "id"),
            ("CSV", None, "names", "/in/names.csv", "../a b/ü%41[x]:*", "id, X.Y"),
            ("CSV", None, "single", "/in/single.csv", "single", "id"),
            ("CSV", None, "single", "/in/single.csv", " ", "id"),
            ("CSV", None, "single", "/in/single.csv", "keyless", None),
            ("CSV", None, "hollow", "/in/hollow.csv", "hollow", "id"),
            ("CSV", None, "broken", "/in/broken.csv", "broken", "id"),
            ("CSV", None, " ", "/in/steady.csv", "nameless", "id"),
            ("CSV", None, "lost", "/in/lost.csv", "lost", "id"),
            ("CSV", None, "pathless", " ", "pathless", "id"),
            (None, None, "unknown", "/in/steady.csv", "unknown", "id"),
        ]
        columns = (
            "source_system",
            "source_database",
            "source_table",
            "file_path",
            "target_table",
            "primary_key",
        )
        self.shuffle(loads)
        active_configs = [
            {
                "config_id": 1000 + i,
                "is_active": True,
                "target_schema": "etl_data",
                **dict(zip(columns, load)),
            }
            for i, load in enumerate(loads)
        ]
        return active_configs + self.rows(
            70, "config_id", is_active=[False, None], **self.form_fields()
        )

    def deliveries(self) -> tuple[Table, Table]:
        files = []
        records = [{"file_id": 999, "record_no": 1, "record_text": "of no file"}]
        for feed_index, (path, headers) in enumerate(FEEDS.items()):
            for delivery_index, header in enumerate(headers):
                file_id = 20 * delivery_index + feed_index
                files.append(
                    {
                        "file_id": file_id,
                        "file_path": path,
                        "landed_at": DAYS[0],
                        "header_text": header,
                    }
                )
                columns = (
                    (header or "")
                    .replace('"c,d"', "c")
                    .replace('"', "")
                    .lower()
                    .split(",")
                )
                record_count = (
                    0 if (path, delivery_index) == ("/in/hollow.csv", 1) else 30
                )
                for record_no in self.sample(range(-5, 500), record_count):
                    text = ",".join(
                        self.choice(CELLS.get(column, FREE_TEXT_CELLS))
                        for column in columns
                    )
                    if self.random() < 0.15:
                        text = self.choice(
                            ["", " ", text + ",surplus", '"closed"early,x', '"a"b"c"']
                        )
                    records.append(
                        {
                            "file_id": file_id,
                            "record_no": record_no,
                            "record_text": text,
                        }
                    )
        return files, records

    def catalog(self) -> Table:
        rows = []
        source_tables = [("db1", table) for table in TABLES] + [
            ("db2", table) for table in TABLES[::4]
        ]
        for database, table in [*source_tables, ("crm", "stock_counts")]:
            for scanned_at in self.sample(DAYS, self.randint(1, 3)):
                has_stable_schema = table in TABLES[:2]
                for name in (
                    ["id"]
                    if has_stable_schema
                    else self.sample([*COLUMNS, "ID", "Name"], self.randint(1, 7))
                ):
                    data_type = "int" if has_stable_schema else self.choice(TYPES)
                    rows.append(
                        {
                            "database_name": database,
                            "table_name": table,
                            "scanned_at": scanned_at,
                            "column_name": name,
                            "ordinal_position": self.randint(1, 3),
                            "data_type": data_type,
                            "column_type": data_type + self.choice(["", "(9)"]),
                        }
                    )
        return rows

    def schema_log(self) -> Table:
        entries = [
            ("MYSQL", "t0", "id", 1, "int", "ADD", 1),
            ("MYSQL", "t1", "id", 1, "int", "ADD", 1),
            ("MYSQL", "t1", "id", None, None, "REMOVE", 2),
            ("CSV", "hollow", "id", 1, "bigint", "ADD", 1),
            ("CSV", "hollow", "void", 2, None, "ADD", 1),
            ("CSV", "single", "gone", None, None, "REMOVE", 4),
            ("CSV", "drifting", "ratio", 1, "bigint", "ADD", 1),
            ("CSV", "drifting", "mixed", 2, "double", "ADD", 1),
            ("CSV", "drifting", "n", 3, "boolean", "ADD", 1),
        ]
        for system, table in [("MYSQL", table) for table in TABLES[2:-3]] + [
            ("CSV", "t2"),
            ("mysql", "t13"),
        ]:
            for version in range(1, self.randint(2, 6)):
                for name in self.sample([*COLUMNS, "Name"], self.randint(1, 6)):
                    position = self.choice([1, 1, 1, 2, None])
                    data_type = self.choice(["int", "int", *TYPES, None])
                    action = self.choice(
                        ["ADD", "ADD", "MODIFY", "REMOVE", "REMOVE", "remove"]
                    )
                    entries.append(
                        (system, table, name, position, data_type, action, version)
                    )
        columns = "source_system source_table column_name ordinal_position data_type action_type schema_version".split()
        rows = [
            {**dict(zip(columns, entry)), "recorded_at": self.time(nullable=False)}
            for entry in entries
        ]
        return rows + self.sample(rows, 20)

    def runs(self) -> Table:
        counts = [None, 0, 0, 1, 1, 2, 3, 9, 100]
        watermarks = [
            "2025-04-01 00:00:00",
            "2025-11-31 00:00:00",
            "2025-12-01",
            "2025-12-01 00:00:00.5",
            "9",
            None,
        ]
        return self.rows(
            900,
            "run_id",
            config_id=[None, 1000, 1000, 1000, 1001, 1002, 5, 77777],
            source_system=[None, "MYSQL", "MYSQL", "CSV"],
            source_table=[None, "member_updates", *TABLES[:5]],
            target_table=[None, " ", "a", " A ", "b"],
            run_start=self.times(),
            run_end=self.times(),
            insert_count=counts,
            update_count=counts,
            reject_count=counts,
            status=[
                None,
                "success",
                "FAILED ",
                "FAILED",
                "FAILED",
                "SUCCESS",
                "SUCCESS",
                "SUCCESS",
            ],
            error_message=[
                None,
                "",
                " : x",
                "Timeout: a",
                " timeout\nb: c",
                "plain",
                "a\r\nb",
            ],
            high_water_mark=watermarks,
        )

    def vectors(self) -> list[list[float | None] | None]:
        valid = [
            [self.gauss(0, scale) for _ in range(EMBEDDING_DIM)]
            for scale in [0, 0.001] + [0.1] * 30
        ]
        short = valid[5][1:]
        return [
            *valid,
            None,
            [],
            short,
            [*short, math.nan],
            [*short, -math.inf],
            [*short, None],
            [*short, 1, 1],
        ]


def tables(seed: int) -> dict[str, Table]:
    """Generate the rows of every table, keyed by table name."""
    generator = _DataGenerator(seed)
    files, records = generator.deliveries()
    amounts = [None, Decimal("0.00"), Decimal("-0.05"), Decimal("9999999999.99")]
    updates = generator.rows(
        150,
        "update_id",
        member_id=[None, "7", "7", *MEMBER_IDS[:-4]],
        full_name=TEXTS,
        email=[*TEXTS, "a\0"],
        age=[None, -1, 41],
        town=TEXTS,
        balance=amounts,
        verified=[None, True, False],
        joined_on=[None, date(1999, 12, 31)],
        updated_at=generator.times(),
        notes=[*TEXTS, "\0", "ß" * 40_000],
    )
    members = [
        {
            "member_id": key,
            "age": generator.choice(["41", "41.0"]),
            "tier": generator.choice(TEXTS),
        }
        for key in MEMBER_IDS[2:]
    ]
    phrases = [
        *TEXTS,
        "Is T1 like t2?",
        "t3_x",
        "id name age",
        "age, name; ID",
        "größe ٣ e\u0301",
        "?!",
    ]
    vectors = generator.vectors()
    configs = generator.configs()
    return {
        "load_configs": configs,
        "cursor_configs": [
            {
                **config,
                "load_type": "INCREMENTAL",
                "cursor_column": CURSORS.get(config["source_table"]),
            }
            for config in configs
        ],
        "config_requests": generator.rows(
            40,
            "request_id",
            submitted_at=generator.times(False),
            **generator.form_fields(),
        ),
        "csv_files": files,
        "csv_records": generator.sample(records, len(records)),
        "member_updates": updates + generator.sample(updates, 30),
        "member_target": members,
        "stock_counts": generator.rows(
            120,
            "count_id",
            depot_no=[None, 1, 12, -1],
            article_no=[None, 23, 3, 2**62],
            quantity=[None, -4, 0],
            unit_cost=amounts,
            counted_at=generator.times(),
        ),
        "catalog_columns": generator.catalog(),
        "schema_log": generator.schema_log(),
        "run_log": generator.runs(),
        "doc_vectors": generator.rows(
            90,
            "doc_id",
            source_table=[None, "T1", *TABLES[:4]],
            doc_text=TEXTS,
            embedding=vectors,
        ),
        "questions": generator.rows(
            50,
            "question_id",
            asked_at=generator.times(),
            question=phrases,
            embedding=vectors,
        ),
        "documents": generator.rows(40, "doc_id", text=phrases),
        "benchmark": generator.rows(12, "item_id", text=phrases),
    }


def write_dataset(output_dir: Path, rows_by_table: dict[str, Table]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
