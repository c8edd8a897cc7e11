"""Link products to dimensions: foreign keys for single-valued attributes, bridge tables for multi-valued ones."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, max_by, when

from starloom.functions.lists import is_multivalued
from starloom.functions.text import is_placeholder, meaningful, quoted, strip
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.products import collapse_groups, first_row_per_key
from starloom.operators.reshape import unpivot_cells, union_all
from starloom.operators.tokens import (
    extract_linked_values,
    extract_list_values,
    attribute_delimiter,
)
from starloom.session import checkpoint, create_local_table
from starloom.spec import ROW_NO, CatalogSpec, foreign_key_column

SINGLE, MANY_TO_MANY = "single", "many_to_many"

LINK_COLUMNS = ["cleaned_id", "attribute", "value_id"]

# Join key column between products and links. Its name cannot collide with an export column.
LINK_KEY = "link key"


@dataclass(frozen=True)
class Relations:
    """Attributes grouped by cardinality: ``single`` use a foreign key, ``multi`` use a bridge table."""

    single: tuple[str, ...]
    multi: tuple[str, ...]

    def by_attribute(self) -> dict[str, str]:
        return dict.fromkeys(self.single, SINGLE) | dict.fromkeys(
            self.multi, MANY_TO_MANY
        )


def count_multi_valued_products(
    products: DataFrame, spec: CatalogSpec, per: Sequence[str] = ()
) -> DataFrame:
    """Count the multi-valued products of each attribute (``list_products``) and find their ``first_row_no``."""
    cells = unpivot_cells(products, spec.attributes, [*per, ROW_NO])
    list_row_no = when(
        is_multivalued(col("cell"), attribute_delimiter(spec)), col(ROW_NO)
    )
    return (
        cells.withColumn("list_row", list_row_no)
        .groupBy(*per, "attribute")
        .agg(
            count("list_row").alias("list_products"),
            F.min("list_row").alias("first_row_no"),
        )
    )


def classify(products: DataFrame, spec: CatalogSpec) -> Relations:
    """Classify attributes by cardinality. An attribute is many-to-many if any product has multiple values for it."""
    multi_valued = (
        count_multi_valued_products(products, spec)
        .filter("list_products > 0")
        .select("attribute")
    )
    multi_valued_names = {row.attribute for row in multi_valued.collect()}
    return Relations(
        single=tuple(
            name for name in spec.attributes if name not in multi_valued_names
        ),
        multi=tuple(name for name in spec.attributes if name in multi_valued_names),
    )


def add_foreign_key_columns(
    products: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add a null foreign key column for each attribute that does not have one."""
    missing = [
        name
        for name in map(foreign_key_column, attributes)
        if name not in products.columns
    ]
    return products.selectExpr(
        "*", *(f"bigint(null) AS {quoted(name)}" for name in missing)
    )


def set_foreign_keys(
    products: DataFrame, updates: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Set each product's foreign keys to the latest values for its ``LINK_KEY``, keeping those with no update.

    ``updates`` has the columns ``product_key``, ``row_no``, ``attribute`` and ``value_id``.
    """
    target = add_foreign_key_columns(products, attributes)
    if not attributes:
        return target
    attribute = col("attribute")
    row_no = col(ROW_NO)
    latest_ids = [
        max_by("value_id", when(attribute == name, row_no)) for name in attributes
    ]
    latest_updates = (
        updates.filter(attribute.isin(list(attributes)))
        .groupBy(col("product_key").alias(LINK_KEY))
        .agg(array(*latest_ids).alias("_written"))
    )
    update_exprs = {
        name: expr(f"coalesce(_written[{index}], {quoted(name)})")
        for index, name in enumerate(map(foreign_key_column, attributes))
    }
    return (
        lookup_join(target, latest_updates, [LINK_KEY], "left")
        .withColumns(update_exprs)
        .select(*target.columns)
    )


def replace_foreign_keys(
    products: DataFrame, cells: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Overwrite foreign keys from ``cells`` (``product_id``, ``attribute``, ``value_id``), with null if unmatched."""
    if not attributes:
        return products
    attribute = col("attribute")
    value_id = col("value_id")
    id_exprs = [
        F.max(when(attribute == name, value_id)).alias(foreign_key_column(name))
        for name in attributes
    ]
    pivoted = cells.groupBy(col("product_id").alias("id")).agg(*id_exprs)
    return (
        products.drop(*map(foreign_key_column, attributes))
        .join(pivoted, "id", "left")
        .select(*products.columns)
    )


def propagate_values_by_key(products: DataFrame, linked_values: DataFrame) -> DataFrame:
    """Join each product id, as ``cleaned_id``, to every distinct value linked to its ``LINK_KEY``."""
    distinct_values = linked_values.drop(ROW_NO, "position").distinct()
    product_keys = products.select(
        col("id").alias("cleaned_id"), col(LINK_KEY).alias("product_key")
    )
    return lookup_join(product_keys, distinct_values, ["product_key"]).drop(
        "product_key"
    )


def bridge_values(
    rows: DataFrame,
    new_rows: DataFrame,
    existing: DataFrame | None,
    spec: CatalogSpec,
    attributes: Sequence[str],
) -> DataFrame:
    """Return the distinct ``cleaned_id``, ``attribute`` and ``value`` that an export's product ``rows`` link by key.

    ``new_rows`` is the subset of ``rows`` to insert as products, and ``existing`` holds the stored products.
    All three have ``id`` and ``LINK_KEY``. A product with a unique key takes its values from its own row,
    so only rows with shared keys are shuffled.
    """
    existing_keys = [] if existing is None else [existing.select("id", LINK_KEY)]
    key_counts = (
        union_all(rows.select("id", LINK_KEY), *existing_keys).groupBy(LINK_KEY).count()
    )
    shared_keys = broadcast_if_small(key_counts.filter("count > 1").select(LINK_KEY))
    unique_key_rows = lookup_join(new_rows, shared_keys, [LINK_KEY], "left_anti")
    direct_values = extract_list_values(
        unique_key_rows, replace(spec, attributes=tuple(attributes)), keep=["id"]
    )
    shared_key_rows = lookup_join(
        union_all(new_rows.select("id", LINK_KEY), *existing_keys),
        shared_keys,
        [LINK_KEY],
        "left_semi",
    )
    shared_values = extract_linked_values(
        lookup_join(rows, shared_keys, [LINK_KEY], "left_semi"), spec, split=attributes
    )
    return direct_values.selectExpr(
        "id AS cleaned_id", "attribute", "value"
    ).unionByName(propagate_values_by_key(shared_key_rows, shared_values))


def find_new_links(
    pairs: DataFrame, stored_links: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the product-value pairs not yet in a bridge table. Only links of the given ``products`` are shuffled."""
    product_ids = broadcast_if_small(products.select(col("id").alias("cleaned_id")))
    existing_links = lookup_join(
        stored_links.select(*LINK_COLUMNS), product_ids, ["cleaned_id"], "left_semi"
    )
    return pairs.join(existing_links.distinct(), LINK_COLUMNS, "left_anti")


def count_combinations(
    export: DataFrame, spec: CatalogSpec, single_attr: str, multi_attr: str
) -> DataFrame:
    """Count the ``products`` for each value combination of a single-valued and a multi-valued attribute.

    Products that share a stripped key share their links, so each such group is counted as a whole.
    """
    products = checkpoint(first_row_per_key(export, spec, [single_attr, multi_attr]))
    key, value = col(spec.key), col(single_attr)
    groups = (
        products.filter(~is_placeholder(key))
        .withColumn(single_attr, meaningful(value))
        .groupBy(strip(key).alias("product_key"))
        .agg(
            max_by(value, when(value.isNotNull(), col(ROW_NO))).alias(single_attr),
            count("*").alias("members"),
        )
        .filter(value.isNotNull())
    )
    links = extract_linked_values(products, spec, split=[multi_attr]).select(
        "product_key", col("value").alias(multi_attr)
    )
    pairs = lookup_join(links.distinct(), groups, ["product_key"])
    return pairs.groupBy(single_attr, multi_attr).agg(
        F.sum("members").alias("products")
    )


def cardinality_report(products: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Report each attribute's ``relation``, with the statistics from :func:`count_multi_valued_products`."""
    all_attributes = create_local_table(
        products.sparkSession, [(name,) for name in spec.attributes], "attribute string"
    )
    return all_attributes.join(
        count_multi_valued_products(products, spec), "attribute", "left"
    ).selectExpr(
        "attribute",
        f"if(list_products > 0, '{MANY_TO_MANY}', '{SINGLE}') AS relation",
        "coalesce(list_products, 0) AS list_products",
        "first_row_no",
    )


def drift_report(updates: DataFrame, spec: CatalogSpec, delivery: str) -> DataFrame:
    """Report cardinality drift per ``delivery`` and attribute, against the current foreign key or bridge table."""
    products = collapse_groups(
        updates.select(delivery, ROW_NO, spec.key, *spec.attributes),
        [delivery, spec.key],
    )
    has_foreign_key = col("attribute").isin(list(spec.single_valued))
    has_lists = col("list_products") > 0
    drift = when(has_foreign_key & has_lists, "needs_bridge").when(
        ~has_foreign_key & ~has_lists, "looks_single"
    )
    counts = count_multi_valued_products(products, spec, per=[delivery])
    return counts.select(
        delivery,
        "attribute",
        "list_products",
        drift.otherwise("unchanged").alias("drift"),
    )
