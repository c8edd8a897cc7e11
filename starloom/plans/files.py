"""End-to-end catalog load from a folder of CSV exports."""

from starloom.plans.load import (
    CREATE,
    LoadReport,
    LoadSettings,
    begin_load,
    fingerprint,
    load_into,
    repeated_load,
)
from starloom.session import run_in_parallel
from starloom.sinks.target import Target
from starloom.sources.csv_exports import scan_folder

# Table of rejected headers and records. Columns: file, record_no, reason, fields.
QUARANTINE = "quarantine"


def load_csv_folder(
    folder: str,
    target: Target,
    settings: LoadSettings,
    mode: str = CREATE,
    load_id: str | None = None,
) -> LoadReport:
    """Load all files in a folder as one export; see :func:`starloom.plans.load.load_catalog`.

    Columns are matched by sanitized header name. Files with an invalid header and records with extra
    fields are written to the ``quarantine`` table, which is published together with the catalog.
    """
    draft = begin_load(target, mode, load_id)
    if draft is None:
        return repeated_load(target, settings.spec)
    scan = scan_folder(target.spark, folder, settings.spec)
    if load_id is not None:
        draft.rely_on(fingerprint(settings, scan.files, scan.records.drop("names")))
    export, _ = run_in_parallel(
        target.spark,
        lambda: draft.stage("export", scan.export),
        lambda: draft.append(QUARANTINE, scan.quarantine().hint("rebalance")),
    )
    report = load_into(draft, export, settings)
    draft.publish()
    return report
