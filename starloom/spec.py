"""Catalog export specification: business key, attributes, sizes and list delimiters.

Throughout the library an *export* is a DataFrame with a unique bigint ``row_no``, which defines the
row order, and one raw string column per source field.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from starloom.errors import ColumnError

ROW_NO = "row_no"
OTHER_CELLS = "other_cells"


@dataclass(frozen=True)
class CatalogSpec:
    """Specification for one type of export. All names are sanitized column names.

    Attributes:
        key: Business key column. Rows with the same key are size variants of one product.
        attributes: Columns that become dimension tables.
        size_columns: Columns whose items populate the size dictionary.
        size_marker: Columns with this substring in their name are merged across a product's variants.
        delimiter: Default separator for the items of a list-valued cell.
        own_delimiters: Per-column delimiter overrides.
        verbatim_columns: Free-text columns whose delimiters are left unchanged.
        type_overrides: Data types (BIGINT, DECIMAL, BOOLEAN, TEXT) that override the inferred ones.
        single_valued: Attributes stored as foreign keys in the live schema. Batch loads infer this
            from the data; streaming feeds never see the full dataset, so they use this list.
        cells: Expected export columns. If set, any other columns in a CSV file are collected
            into the single ``other_cells`` column instead of widening the tables.
    """

    key: str
    attributes: tuple[str, ...]
    size_columns: tuple[str, ...] = ()
    size_marker: str = "size"
    delimiter: str = ";"
    own_delimiters: Mapping[str, str] = field(default_factory=dict)
    verbatim_columns: tuple[str, ...] = ()
    type_overrides: Mapping[str, str] = field(default_factory=dict)
    single_valued: tuple[str, ...] = ()
    cells: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for delimiter in (self.delimiter, *self.own_delimiters.values()):
            if len(delimiter) != 1 or delimiter.isspace():
                raise ValueError(
                    f"a delimiter must be one visible character, not {delimiter!r}"
                )

    @property
    def required_columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes, *self.size_columns)

    @property
    def multi_valued(self) -> tuple[str, ...]:
        return tuple(name for name in self.attributes if name not in self.single_valued)

    @property
    def generated_columns(self) -> tuple[str, ...]:
        """Column names generated during a load, which are reserved and may not appear in an export."""
        return ("id", *(foreign_key_column(name) for name in self.attributes))

    def delimiter_of(self, column: str) -> str:
        return self.own_delimiters.get(column, self.delimiter)

    def merged_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the variant-level columns, which are merged across a product's variants."""
        product_columns = {self.key, *self.attributes}
        return [
            name
            for name in columns
            if self.size_marker in name.lower() and name not in product_columns
        ]

    def check_columns(self, columns: Iterable[str]) -> None:
        """Raise a ``ColumnError`` listing all missing columns or, if none, all duplicate and reserved names."""
        name_counts = Counter(columns)
        require_columns(name_counts, (ROW_NO, *self.required_columns))
        conflicts = [
            name
            for name, count in name_counts.items()
            if count > 1 or name in self.generated_columns
        ]
        if conflicts:
            raise ColumnError(
                f"repeated or reserved column names: {', '.join(conflicts)}"
            )


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ColumnError(f"missing columns: {', '.join(missing)}")


def cell_columns(columns: Iterable[str]) -> list[str]:
    """Return an export's columns, excluding the row number."""
    return [name for name in columns if name != ROW_NO]


def foreign_key_column(attribute: str) -> str:
    return f"{attribute}_id"


def bridge_table(attribute: str) -> str:
    return f"product_data_{attribute}_map"


# Column names of the workwear export.
_WORKWEAR_MODEL = CatalogSpec(
    key="product_quality_colour_number",
    attributes=(
        "product_type",
        "range",
        "certification",
        "industry_name",
        "product_type_attributes",
        "segments",
        "quality",
        "colour",
        "quality_number",
        "washing_symbol_name",
        "product_categories",
        "brand",
    ),
    size_columns=(
        "eu_size",
        "eu_size_part_1",
        "eu_size_part_2",
        "uk_size",
        "uk_size_part_1",
        "uk_size_part_2",
        "us_size",
        "us_size_part_1",
        "us_size_part_2",
    ),
    own_delimiters={"product_type_attributes": ","},
    single_valued=("product_type", "range", "colour", "quality_number", "brand"),
)

# All source columns of a complete workwear export, in their usual order.
WORKWEAR_CELLS = (
    _WORKWEAR_MODEL.key,
    "barcode",
    "product_name",
    *_WORKWEAR_MODEL.attributes,
    *_WORKWEAR_MODEL.size_columns,
    "oversized",
    "list_price",
    "weight_kg",
    "pack_count",
    "stock_count",
    "in_stock",
    "col_3d_view",
    "launch_date",
    "description",
)

WORKWEAR = replace(_WORKWEAR_MODEL, cells=WORKWEAR_CELLS)
