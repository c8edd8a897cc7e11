"""Generate a small synthetic test dataset in which nearly every row is an edge case."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.functions.vectors import DIMENSIONS
from starloom.spec import WORKWEAR, WORKWEAR_CELLS

PLACEHOLDERS = [None, "", " ", "\u00a0", "nan", " nan ", "NaN", "none", "None\x1f"]
KEYS = [
    *PLACEHOLDERS,
    "K1",
    "K1 ",
    "\u3000K1",
    "k1",
    "K;2",
    "K ; 2",
    "K | 2",
    *(f"K{n}" for n in range(3, 25)),
]
WORDS = [
    "a",
    "A",
    "b c",
    "b  c",
    "é",
    "e\u0301",
    "😀",
    "\uffee",
    "O'Neil",
    'say "x"',
    "x\\",
    "~",
    "010",
    "10",
]
ITEMS = [*WORDS, " a\t", "\u2003b c\x1c", "x|y", "two\nlines", *PLACEHOLDERS[1:]]
NUMBERS = [
    "1",
    "007",
    " 5 ",
    "+3",
    "-4",
    "1.005",
    "-1.005",
    ".5",
    "5.",
    "1e3",
    "1E-9",
    "99999999.994",
    None,
]
CAST_EDGE_CASES = [
    "49,95",
    "yes",
    "12.0",
    "32F",
    "1e9",
    "99999999.995",
    "9223372036854775808",
    " true",
    "NaN",
    "٣",
    "",
]
BRIDGE_ATTRIBUTES = [*WORKWEAR.multi_valued, "colour", "retired/one"]

VECTOR_TYPE = pa.list_(pa.float32())
TEXT_FIELDS = [(name, pa.string()) for name in WORKWEAR_CELLS]


def write_edge_case_tables(data_dir: Path, seed: int = 11) -> None:
    generator = _EdgeCaseGenerator(random.Random(seed))
    for name, (records, fields) in generator.tables().items():
        generator.random.shuffle(records)
        table = pa.Table.from_pylist(records, pa.schema(fields))
        pq.write_table(table, data_dir / f"{name}.parquet")


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random):
        self.random = source
        self.pick = source.choice

    def tables(self) -> dict[str, tuple[list[dict], list]]:
        pick = self.pick
        int64 = pa.int64()
        string = pa.string()
        # Use negative, very large and sparse row numbers so that ID assignment cannot assume a dense range.
        row_numbers = [
            -(2**62),
            -5,
            0,
            *self.random.sample(range(1, 10**6), 150),
            2**40,
            2**63 - 1,
        ]
        ids = [-3, *self.random.sample(range(1, 90), 45)]
        attributes = [*WORKWEAR.attributes, "retired/one"]
        value_ids = [*range(1, 16), None]
        values = [
            {
                "attribute": name,
                "id": value_id,
                "value": pick([*WORDS, None, "", " a"]),
                "embedding": self.vector(),
            }
            for name in attributes
            for value_id in self.random.sample(
                range(1, 15), 0 if name == "segments" else 9
            )
        ]
        links = [
            {
                "cleaned_id": pick([*ids, 500]),
                "attribute": pick(BRIDGE_ATTRIBUTES),
                "value_id": pick(value_ids),
            }
            for _ in range(1500)
        ]
        requests = [
            {
                "request_id": request_id,
                "product_id": pick([None, None, 500, pick(ids)]),
                "attribute": pick([*attributes, None]),
                "value_id": pick(value_ids),
            }
            for request_id in range(60)
        ]
        searches = [
            {
                "search_id": n,
                "attribute": pick([*attributes, None, None]),
                "phrase": "x",
                "embedding": self.vector(),
            }
            for n in range(30)
        ]
        filters = [
            {
                "filter_id": pick(range(40)),
                "attribute": pick([*attributes[:4], None]),
                "value": pick([*WORDS, None]),
            }
            for _ in range(100)
        ]
        components = [
            0.0078125,
            -0.0078125,
            0.0234375,
            1e12,
            999999e6,
            float("nan"),
            float("inf"),
            None,
            -1e-9,
        ]
        raw_vectors = [
            {"vec_id": n, "embedding": vector}
            for n, vector in enumerate([components, [], None])
        ]
        return {
            "catalog_rows": (
                [{"row_no": n, **self.cells()} for n in row_numbers],
                [("row_no", int64), *TEXT_FIELDS],
            ),
            "catalog_updates": self.updates(),
            "catalog_files": (
                [
                    {
                        "file_id": 7 * n - 20,
                        "file_name": "../same.csv",
                        "content": self.csv_file(n),
                    }
                    for n in range(24)
                ],
                [("file_id", int64), ("file_name", string), ("content", string)],
            ),
            "stored_products": self.products(ids, value_ids),
            "stored_values": (
                values,
                [
                    ("id", int64),
                    ("attribute", string),
                    ("value", string),
                    ("embedding", VECTOR_TYPE),
                ],
            ),
            "stored_links": (
                links,
                [("cleaned_id", int64), ("attribute", string), ("value_id", int64)],
            ),
            "stored_sizes": (
                [
                    {"id": 3 * n, "value": value}
                    for n, value in enumerate(["a", "a", None, "10", "old"])
                ],
                [("id", int64), ("value", string)],
            ),
            "delete_requests": (
                requests,
                [
                    ("request_id", int64),
                    ("product_id", int64),
                    ("attribute", string),
                    ("value_id", int64),
                ],
            ),
            "saved_searches": (
                searches,
                [
                    ("search_id", int64),
                    ("attribute", string),
                    ("phrase", string),
                    ("embedding", VECTOR_TYPE),
                ],
            ),
            "saved_filters": (
                filters,
                [("filter_id", int64), ("attribute", string), ("value", string)],
            ),
            "embeddings": (
                raw_vectors,
                [("vec_id", int64), ("embedding", VECTOR_TYPE)],
            ),
        }

    def list_cell(self, delimiters: list[str]) -> str | None:
        if self.random.random() < 0.1:
            return None
        extra_items = (
            self.pick(delimiters) + self.pick(ITEMS)
            for _ in range(self.random.randrange(3))
        )
        return self.pick(ITEMS) + "".join(extra_items)

    def cells(self, misfits: bool = False) -> dict:
        pick = self.pick
        cast_cases = CAST_EDGE_CASES if misfits else []
        row = {
            name: self.list_cell([";", " ; ", ",", " | ", ";;"])
            for name in WORKWEAR_CELLS
        }
        row |= {
            name: pick([*ITEMS, None, "| a", "a, b"])
            for name in (*WORKWEAR.single_valued, "quality")
        }
        row |= {
            name: pick(NUMBERS + cast_cases) for name in ("list_price", "weight_kg")
        }
        return row | {
            WORKWEAR.key: "hot" if self.random.random() < 0.33 else pick(KEYS),
            "barcode": pick([None, f"20000000000{pick(range(300))}"]),
            "colour": pick([*ITEMS, "a\u00a0|\tb c"]),
            "range": pick([*WORDS, *(["a;new"] if misfits else [])]),
            "pack_count": pick([None, *cast_cases]),
            "stock_count": pick(["0", " 12", "-9223372036854775808", *cast_cases]),
            "in_stock": pick(["True", "FALSE", "true", *cast_cases]),
            "col_3d_view": pick(["True", None]),
            "description": pick([None, "é" * 256, 'warm; "dry"\r\nand, long']),
        }

    def updates(self) -> tuple[list[dict], list]:
        midnight = datetime(2025, 3, 1, tzinfo=UTC)
        timestamps = [
            None,
            *(
                midnight + timedelta(hours=12 * n, microseconds=-(n % 3))
                for n in range(8)
            ),
        ]
        records = [
            {
                "row_no": row_no,
                "batch_no": self.pick(range(1, 8)),
                "exported_at": self.pick(timestamps),
            }
            | self.cells(misfits=True)
            for row_no in self.random.sample(range(-(10**5), 10**5), 120)
        ]
        fields = [
            ("row_no", pa.int64()),
            ("batch_no", pa.int32()),
            ("exported_at", pa.timestamp("us", "UTC")),
        ]
        return records + self.random.choices(records, k=40), fields + TEXT_FIELDS

    def products(self, ids: list[int], value_ids: list) -> tuple[list[dict], list]:
        decimal_type = pa.decimal128(10, 2)
        column_types = {
            "list_price": decimal_type,
            "weight_kg": decimal_type,
            "pack_count": decimal_type,
        }
        column_types |= {"stock_count": pa.int64(), "in_stock": pa.bool_()}
        samples = dict(
            zip(
                column_types,
                [Decimal("-1.25"), None, Decimal("99999999.99"), 2**62, True],
            )
        )
        foreign_keys = [f"{name}_id" for name in WORKWEAR.single_valued]
        records = [
            {
                "id": n,
                **self.cells(),
                **samples,
                **{name: self.pick(value_ids) for name in foreign_keys},
            }
            for n in ids
        ]
        fields = [
            (name, column_types.get(name, data_type)) for name, data_type in TEXT_FIELDS
        ]
        return records, [
            ("id", pa.int64()),
            *fields,
            *((name, pa.int64()) for name in foreign_keys),
        ]

    def vector(self) -> list | None:
        # Use few seeds so that duplicate vectors, and therefore tied scores, are common.
        rng = random.Random(self.pick(range(25)))
        valid = [rng.gauss(0, 1) for _ in range(DIMENSIONS)]
        invalid = [
            [bad_value, *valid[1:]] for bad_value in (None, float("nan"), float("-inf"))
        ]
        return (
            valid
            if self.random.random() < 0.7
            else self.pick([None, [], valid[:9], [0.0] * DIMENSIONS, *invalid])
        )

    def csv_file(self, file_index: int) -> str:
        if file_index < 3:
            return ["", "\ufeff", "\r\n\n"][file_index]
        columns = self.random.sample(WORKWEAR_CELLS, len(WORKWEAR_CELLS))
        columns = [
            name
            for name in columns
            if name != {3: "brand", 4: "barcode"}.get(file_index)
        ]
        extra_headers = {
            5: ["ID"],
            6: [" ", ""],
            7: ["eu-size"],
            8: [" Größe? ", "9" * 70, "Row no", "Brand id", "a,\nb"],
        }
        header = [
            name.removeprefix("col_").replace("_", self.pick(" -")).title()
            for name in columns
        ]
        header += extra_headers.get(file_index, [])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.pick(["\n", "\r\n"]),
            quoting=self.pick([0, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(0 if file_index == 9 else self.random.randrange(1, 9)):
            row = self.cells(True) | {
                "launch_date": self.pick(["N/A", " N/A", "null", "Null"])
            }
            record = [row[name] for name in columns] + ["x"] * (
                len(header) - len(columns)
            )
            writer.writerow(
                self.pick([record] * 5 + [record[:20], [*record, ""], [], [" "]])
            )
        return self.pick(["", "\ufeff", "\n"]) + self.pick(
            [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
        )
