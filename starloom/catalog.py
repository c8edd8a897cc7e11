"""The normalized schema as DataFrames.

The dimension tables are unioned in ``values`` and the bridge tables in ``links``, each with an
``attribute`` column, so that one Spark job can process all of them. :meth:`Catalog.tables` exposes
the same data under the relational table names.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from starloom.operators.joins import lookup_join
from starloom.operators.reshape import unpivot_cells, union_all
from starloom.session import create_local_table
from starloom.spec import CatalogSpec, bridge_table, foreign_key_column

RAWDATA = "rawdata"
PRODUCTS = "product_data"
DIMENSIONS = "dimensions"
BRIDGES = "bridges"
SIZES = "sizes"

VALUES_SCHEMA = "attribute string, id bigint, value string, embedding array<float>"
LINKS_SCHEMA = "cleaned_id bigint, attribute string, value_id bigint"
SIZES_SCHEMA = "id bigint, value string"

VALUE_ID = ["attribute", "value_id"]


@dataclass(frozen=True)
class Catalog:
    """A catalog snapshot. ``bridges`` lists the attributes that have a bridge table, even an empty one."""

    spec: CatalogSpec
    products: DataFrame
    values: DataFrame
    links: DataFrame
    sizes: DataFrame
    rawdata: DataFrame | None = None
    bridges: tuple[str, ...] = ()

    @classmethod
    def empty(cls, spark: SparkSession, spec: CatalogSpec) -> "Catalog":
        schemas = ("id bigint", VALUES_SCHEMA, LINKS_SCHEMA, SIZES_SCHEMA)
        return cls(spec, *(create_local_table(spark, [], schema) for schema in schemas))

    @property
    def spark(self) -> SparkSession:
        return self.products.sparkSession

    @property
    def foreign_keys(self) -> list[str]:
        """The attributes that have a foreign-key column in the product table."""
        columns = self.products.columns
        return [
            name for name in self.spec.attributes if foreign_key_column(name) in columns
        ]

    def changed(self, **tables) -> "Catalog":
        return replace(self, **tables)

    def with_bridges(self, attributes: Sequence[str]) -> "Catalog":
        """Return a copy with additional bridge tables declared for ``attributes``."""
        declared = {*self.bridges, *attributes}
        return self.changed(
            bridges=tuple(name for name in self.spec.attributes if name in declared)
        )

    def value_rows(self, *columns: str) -> DataFrame:
        """Select ``attribute``, ``value_id`` and the given columns from all dimension rows."""
        return self.values.selectExpr("attribute", "id AS value_id", *columns)

    def foreign_key_cells(self, *extra_columns: str) -> DataFrame:
        """Unpivot the foreign-key columns to ``product_id``, ``attribute`` and ``value_id``, keeping nulls."""
        fk_columns = [
            col(foreign_key_column(name)).alias(name) for name in self.foreign_keys
        ]
        wide_df = self.products.select(
            col("id").alias("product_id"), *extra_columns, *fk_columns
        )
        long_df = unpivot_cells(
            wide_df, self.foreign_keys, ["product_id", *extra_columns]
        )
        return long_df.withColumn("value_id", expr("bigint(cell)")).drop("cell")

    def references(self) -> DataFrame:
        """Return ``product_id``, ``attribute`` and ``value_id`` for every reference from an existing product.

        Duplicates and references to missing values are kept. ``in_bridge`` distinguishes links from foreign keys.
        """
        links_df = self.links.selectExpr(
            "cleaned_id AS product_id", *VALUE_ID, "true AS in_bridge"
        )
        matched_links_df = lookup_join(
            links_df,
            self.products.selectExpr("id AS product_id"),
            ["product_id"],
            "left_semi",
        )
        foreign_keys_df = self.foreign_key_cells().selectExpr("*", "false AS in_bridge")
        return matched_links_df.unionByName(foreign_keys_df).filter(
            "value_id IS NOT NULL"
        )

    def memberships(self, *value_columns: str) -> DataFrame:
        """Return the distinct references whose product and value both exist."""
        pairs_df = self.references().select("product_id", *VALUE_ID).distinct()
        return lookup_join(pairs_df, self.value_rows(*value_columns), VALUE_ID)

    def tables(self) -> dict[str, DataFrame]:
        """Return the relational tables by name, in dependency order (referenced tables first)."""
        tables = {} if self.rawdata is None else {RAWDATA: self.rawdata}
        for name in self.spec.attributes:
            tables[name] = self.values.filter(col("attribute") == name).select(
                "id", "value", "embedding"
            )
        tables |= {SIZES: self.sizes, PRODUCTS: self.products}
        for name in self.bridges:
            bridge_df = self.links.filter(col("attribute") == name).select(
                "cleaned_id", "value_id"
            )
            tables[bridge_table(name)] = bridge_df.toDF(
                "cleaned_id", foreign_key_column(name)
            )
        return tables

    def create_views(self) -> None:
        """Register the relational tables as temporary views for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def table_counts(self) -> DataFrame:
        """Return ``table_name``, ``row_count`` and ``max_id`` for every relational table, including empty ones."""
        tables_with_ids = {
            PRODUCTS: self.products,
            SIZES: self.sizes,
            RAWDATA: self.rawdata,
        }
        tables_with_ids = {
            name: df for name, df in tables_with_ids.items() if df is not None
        }
        table_names = [
            *tables_with_ids,
            *self.spec.attributes,
            *map(bridge_table, self.bridges),
        ]
        rows_df = union_all(
            *(
                df.selectExpr(f"'{name}' AS table_name", "id")
                for name, df in tables_with_ids.items()
            ),
            self._own(self.values).selectExpr("attribute AS table_name", "id"),
            self._own(self.links).select(
                bridge_table_name(col("attribute")).alias("table_name")
            ),
        )
        table_names_df = create_local_table(
            self.spark, [(name,) for name in table_names], "table_name string"
        )
        return (
            union_all(rows_df.selectExpr("*", "true AS stored"), table_names_df)
            .groupBy("table_name")
            .agg(count("stored").alias("row_count"), F.max("id").alias("max_id"))
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return df.filter(col("attribute").isin(list(self.spec.attributes)))


@dataclass(frozen=True)
class CatalogChange:
    """The result of an operation: the updated, unpublished catalog and a report of the changes."""

    catalog: Catalog
    report: DataFrame


def bridge_table_name(attribute: Column) -> Column:
    return concat(lit("product_data_"), attribute, lit("_map"))
