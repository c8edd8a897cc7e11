"""End-to-end incremental load for a feed whose rows arrive in any order and in batches of any size.

An append load evaluates each export independently. A feed must produce the same catalog regardless of batch
boundaries, so every rule here depends only on the set of rows seen so far. Only ids depend on arrival order.

- Each exact key in the feed maps to one product, with the cells of its latest row and the sizes of all its rows.
- The latest row is chosen by export time, with ties broken by the highest ``row_no``. Late-arriving
  data therefore never overwrites a more recently exported row.
- A foreign key references the latest non-list value for its key. A bridge holds every value from every row.
- Cardinality only widens: an attribute with a foreign key gains a bridge when its first list arrives, and that
  bridge is backfilled from earlier rows. Attributes without a foreign key always have a bridge.
- Columns are cast to their stored or overridden types. All others remain text, because a type inferred
  from one batch may not hold for the next.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    flatten,
    isnull,
    lit,
    min_by,
    struct,
)

from starloom.catalog import BRIDGES, DIMENSIONS, PRODUCTS, RAWDATA, SIZES, Catalog
from starloom.functions.kinds import TEXT
from starloom.operators import dimensions, links, typed
from starloom.operators.embedding import embed_new_values
from starloom.operators.integrity import require_sound
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.links import LINK_KEY
from starloom.operators.numbering import assign_dense_ids
from starloom.operators.products import (
    collapse_groups,
    concat_sizes,
    normalize_lists,
    product_columns,
)
from starloom.operators.reshape import union_all
from starloom.operators.tokens import extract_linked_values, nullify_list_cells
from starloom.plans.load import LoadSettings
from starloom.plans.rawdata import given_kinds, keep_unfit_cells, number_rows
from starloom.session import checkpoint, run_in_parallel
from starloom.sinks.catalogs import (
    ATTRIBUTE_PARTITION_COLUMNS,
    open_catalog,
    record_encoder,
)
from starloom.sinks.target import Draft
from starloom.sources.tables import DELIVERY_COLUMNS
from starloom.spec import ROW_NO, cell_columns

# State tables for later batches: each feed product as source text, and each key's values with their recency.
FEED_PRODUCTS = "feed_products"
FEED_VALUES = "feed_values"

# Sort key that orders the latest row first and rows without an export time last.
_RECENCY_ORDER = f"named_struct('time', coalesce(~unix_micros(exported_at), {2**63 - 1}), 'place', ~{ROW_NO}) AS _age"


def load_deliveries(draft: Draft, batch_df: DataFrame, settings: LoadSettings) -> None:
    """Load previously unseen feed rows into all draft tables and validate the additions. The caller must publish."""
    settings.spec.check_columns(batch_df.drop(*DELIVERY_COLUMNS).columns)
    record_encoder(draft, settings.encoder)
    _FeedLoader(draft, batch_df, settings).run()


class _FeedLoader:
    def __init__(self, draft: Draft, batch_df: DataFrame, settings: LoadSettings):
        self.draft = draft
        self.spec = settings.spec
        self.encoder = settings.encoder
        self.spark = draft.target.spark
        self.start = draft.preview()
        self.stored = open_catalog(self.start, self.spec)
        self.export = batch_df.drop(*DELIVERY_COLUMNS)
        self.aged = batch_df.selectExpr("*", _RECENCY_ORDER).drop(*DELIVERY_COLUMNS)
        self.cells = cell_columns(self.export.columns)
        self.sizes = self.spec.merged_columns(self.cells)
        fk_attributes = {*self.spec.single_valued, *self.stored.foreign_keys}
        self.keyed = [name for name in self.spec.attributes if name in fk_attributes]
        text_kinds = dict.fromkeys(
            (self.spec.key, *self.spec.attributes, *self.sizes), TEXT
        )
        self.raw_kinds = given_kinds(self.start, RAWDATA, self.cells, self.spec)
        self.product_kinds = (
            given_kinds(self.start, PRODUCTS, self.cells, self.spec) | text_kinds
        )

    def run(self) -> None:
        sources = {
            RAWDATA: (self.export, self.raw_kinds),
            PRODUCTS: (self.export, self.product_kinds),
        }
        rawdata, _, relations, products, (values, sizes) = run_in_parallel(
            self.spark,
            self._write_rawdata,
            partial(keep_unfit_cells, self.draft, sources),
            partial(links.classify, self.export, self.spec),
            self._merge_products,
            self._write_values,
        )
        bridged = {name for name in self.spec.attributes if name not in self.keyed}
        bridged.update(self.start.notes.get("feed_bridges", ()))
        promoted = sorted({*relations.multi} - bridged)
        bridged = sorted(bridged.union(promoted))
        self.draft.notes.update(
            feed_bridges=bridged, bridges=self.stored.with_bridges(bridged).bridges
        )

        write_bridges = partial(self._write_bridges, products, bridged, promoted)
        written, new_links = run_in_parallel(
            self.spark, partial(self._write_products, products), write_bridges
        )
        additions = Catalog(
            self.spec,
            written.join(products, "id", "left_semi"),
            values,
            new_links,
            sizes,
            rawdata,
        )
        require_sound(additions, parents=open_catalog(self.draft.preview(), self.spec))

    def _write_rawdata(self) -> DataFrame:
        def build_rawdata() -> DataFrame:
            return typed.cast_cells(
                number_rows(self.export, self.start).drop(ROW_NO), self.raw_kinds
            )

        return self.draft.append(RAWDATA, build_rawdata)

    def _merge_products(self) -> DataFrame:
        """Upsert the batch into the feed state and return its keys' current products, typed and with stable ids."""
        key = struct(self.spec.key).alias("_key")
        incoming = collapse_groups(
            self.aged, [self.spec.key], gather=self.sizes, order=col("_age")
        ).drop("variant_rows")
        incoming = self.draft.stage("products", incoming.select("*", key))
        batch_keys = broadcast_if_small(incoming.select("_key"))
        updates = incoming.withColumn("id", lit(None).cast("bigint"))
        has_history = FEED_PRODUCTS in self.draft.tables
        existing = (
            self.draft.withdraw(FEED_PRODUCTS, incoming.select("_key"))
            if has_history
            else updates.limit(0)
        )

        def merge_updates() -> DataFrame:
            combined = lookup_join(
                existing, batch_keys, ["_key"], "left_semi"
            ).unionByName(updates)
            latest = min_by(
                struct(*combined.drop("id", *self.sizes).columns), "_age"
            ).alias("_latest")
            sizes = [
                array_distinct(flatten(collect_list(name))).alias(name)
                for name in self.sizes
            ]
            current = combined.groupBy("_key").agg(
                F.max("id").alias("id"), latest, *sizes
            )
            current = checkpoint(current.select("id", "_latest.*", *self.sizes))
            inserted = assign_dense_ids(
                current.filter("id IS NULL").drop("id"),
                ROW_NO,
                after=self.stored.products,
            )
            return union_all(
                current.filter("id IS NOT NULL"),
                inserted,
                lookup_join(existing, batch_keys, ["_key"], "left_anti"),
            )

        current = lookup_join(
            self.draft.append(FEED_PRODUCTS, merge_updates),
            batch_keys,
            ["_key"],
            "left_semi",
        )
        products = concat_sizes(current, self.spec, self.sizes).select(
            "id", *product_columns(self.cells, self.spec)
        )
        text_columns = [
            name for name in self.cells if self.product_kinds.get(name, TEXT) == TEXT
        ]
        return checkpoint(
            typed.cast_cells(
                normalize_lists(products, self.spec, text_columns), self.product_kinds
            )
        )

    def _write_values(self) -> tuple[DataFrame, DataFrame]:
        """Append new dimension values and sizes, and record each key's values. Return the new values and sizes."""
        df = normalize_lists(self.aged, self.spec, [self.spec.key])
        bridge_values = extract_linked_values(df, self.spec, split=self.spec.attributes)
        fk_values = extract_linked_values(
            nullify_list_cells(df, self.spec),
            self.spec,
            whole=self.keyed,
            keep=[ROW_NO, "_age"],
        )
        linked_values = (
            union_all(bridge_values, fk_values)
            .groupBy("product_key", "attribute", "value")
            .agg(
                F.min(ROW_NO).alias(ROW_NO),
                min_by("position", struct(ROW_NO, "position")).alias("position"),
                F.min("_age").alias("_age"),
                bool_or(isnull("_age")).alias("for_bridge"),
            )
        )
        linked_values = self.draft.stage("given", linked_values)
        tokens = dimensions.extracted_mentions(
            self.export, self.spec, (*self.spec.attributes, *self.spec.size_columns)
        )
        existing_values = dimensions.union_sizes(self.stored.values, self.stored.sizes)
        mentions = tokens.unionByName(dimensions.linked_mentions(linked_values))
        new_values = self.draft.stage(
            "values", partial(dimensions.new_values, mentions, existing_values)
        )
        resolved = dimensions.resolve_ids(
            linked_values, dimensions.append_values(existing_values, new_values)
        )
        is_size = col("attribute") == SIZES
        embed_values = partial(
            embed_new_values, new_values.filter(~is_size), self.encoder
        )
        values, sizes, _ = run_in_parallel(
            self.spark,
            partial(
                self.draft.append, DIMENSIONS, embed_values, ATTRIBUTE_PARTITION_COLUMNS
            ),
            partial(
                self.draft.append,
                SIZES,
                new_values.filter(is_size).select("id", "value"),
            ),
            partial(
                self.draft.append,
                FEED_VALUES,
                resolved.drop("value", ROW_NO, "position"),
            ),
        )
        return values, sizes

    def _values_of(self, products: DataFrame) -> DataFrame:
        """Return all feed values recorded so far for the keys of these products."""
        keys = broadcast_if_small(
            products.select(col(self.spec.key).alias("product_key")).distinct()
        )
        return lookup_join(
            self.draft.preview().read(FEED_VALUES), keys, ["product_key"], "left_semi"
        )

    def _write_products(self, products: DataFrame) -> DataFrame:
        affected = products
        if self.start.row_count(PRODUCTS):
            existing = self.draft.withdraw(PRODUCTS, products.select(self.spec.key))
            affected = union_all(existing.join(products, "id", "left_anti"), products)
        candidates = self._values_of(products).filter("_age IS NOT NULL")
        latest = candidates.groupBy("product_key", "attribute").agg(
            min_by("value_id", "_age").alias("value_id")
        )
        with_join_key = affected.withColumn(LINK_KEY, col(self.spec.key))
        linked = links.set_foreign_keys(
            with_join_key, latest.withColumn(ROW_NO, lit(0)), self.keyed
        )
        return self.draft.append(PRODUCTS, linked.drop(LINK_KEY))

    def _write_bridges(
        self, products: DataFrame, bridged: Sequence[str], promoted: Sequence[str]
    ) -> DataFrame:
        values = self._values_of(products).filter(col("attribute").isin(bridged))
        if promoted:
            values = values.unionByName(
                self.draft.preview()
                .read(FEED_VALUES)
                .filter(col("attribute").isin(promoted))
            )
        values = checkpoint(
            values.filter("for_bridge")
            .select("product_key", "attribute", "value_id")
            .distinct()
        )
        affected = products.select("id", col(self.spec.key).alias(LINK_KEY))
        if self.start.row_count(PRODUCTS):
            keys = broadcast_if_small(
                values.select(col("product_key").alias(LINK_KEY)).distinct()
            )
            existing = self.stored.products.select(
                "id", col(self.spec.key).alias(LINK_KEY)
            )
            affected = checkpoint(
                lookup_join(existing, keys, [LINK_KEY], "left_semi")
                .unionByName(affected)
                .distinct()
            )
        new_links = links.find_new_links(
            links.propagate_values_by_key(affected, values), self.stored.links, affected
        )
        return self.draft.append(BRIDGES, new_links, ATTRIBUTE_PARTITION_COLUMNS)
