"""Read and publish catalogs in a target, with one partition directory per dimension and per bridge."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starloom.catalog import BRIDGES, DIMENSIONS, PRODUCTS, RAWDATA, SIZES, Catalog
from starloom.encoders import Encoder
from starloom.errors import EncoderMismatchError
from starloom.session import run_in_parallel
from starloom.sinks.target import Draft, Release, Target
from starloom.spec import CatalogSpec

log = logging.getLogger(__name__)

ATTRIBUTE_PARTITION_COLUMNS = ("attribute",)

_TABLE_BY_FIELD = {
    "rawdata": RAWDATA,
    "products": PRODUCTS,
    "values": DIMENSIONS,
    "links": BRIDGES,
    "sizes": SIZES,
}


def open_catalog(release: Release, spec: CatalogSpec) -> Catalog:
    """Load the catalog from a release. Missing tables default to empty."""
    stored_tables = {
        field: release.read(name)
        for field, name in _TABLE_BY_FIELD.items()
        if name in release.tables
    }
    catalog = Catalog.empty(release.target.spark, spec).changed(**stored_tables)
    return catalog.with_bridges(release.notes.get("bridges", ()))


def publish_catalog(
    catalog: Catalog,
    target: Target,
    since: Catalog | None = None,
    encoder: Encoder | None = None,
) -> Catalog:
    """Publish a full catalog and return a catalog backed by the published files.

    ``since`` is the catalog this one was derived from. If given, unchanged tables that already exist
    in the target are not rewritten. ``encoder`` is the encoder that produced any new vectors.
    """
    draft = target.begin()

    def is_up_to_date(field: str) -> bool:
        return _TABLE_BY_FIELD[field] in draft.tables and getattr(
            catalog, field
        ) is getattr(since, field, None)

    fields = [
        field
        for field in _TABLE_BY_FIELD
        if getattr(catalog, field) is not None and not is_up_to_date(field)
    ]
    return _publish(draft, catalog, fields, encoder)


def publish_tables(
    target: Target, spec: CatalogSpec, encoder: Encoder | None = None, **tables
) -> Catalog:
    """Publish a subset of a catalog's tables, keyed by :class:`~starloom.catalog.Catalog` field name."""
    catalog = Catalog.empty(target.spark, spec).changed(**tables)
    return _publish(
        target.begin(),
        catalog,
        [field for field in _TABLE_BY_FIELD if field in tables],
        encoder,
    )


def record_encoder(draft: Draft, encoder: Encoder) -> None:
    """Record the encoder in the draft's metadata. Raise if it is unavailable or does not match the stored vectors."""
    encoder.check()
    recorded_name = draft.notes.get("encoder")
    if recorded_name not in (None, encoder.name):
        raise EncoderMismatchError(
            f"the stored vectors are from '{recorded_name}' and cannot be mixed with '{encoder.name}'"
        )
    if recorded_name is None and draft.preview().row_count(DIMENSIONS):
        log.info(
            "the stored vectors name no encoder; taking '%s' to be theirs", encoder.name
        )
    draft.notes["encoder"] = encoder.name


def _publish(
    draft: Draft, catalog: Catalog, fields: Sequence[str], encoder: Encoder | None
) -> Catalog:
    def write(field: str) -> DataFrame:
        name = _TABLE_BY_FIELD[field]
        return draft.replace(
            name,
            getattr(catalog, field),
            ATTRIBUTE_PARTITION_COLUMNS if name in (DIMENSIONS, BRIDGES) else (),
        )

    if encoder is not None:
        record_encoder(draft, encoder)
    written_tables = run_in_parallel(
        catalog.spark, *(partial(write, field) for field in fields)
    )
    published = catalog.changed(**dict(zip(fields, written_tables)))
    if "links" in fields:
        non_empty_bridges = [
            name
            for name in catalog.spec.attributes
            if draft.target.has_partition(draft.tables[BRIDGES], name)
        ]
        published = published.with_bridges(non_empty_bridges)
        draft.notes["bridges"] = published.bridges
    draft.publish()
    return published
