"""Tests for the CLI, run in the shared test Spark session."""

import json
from dataclasses import asdict

import pytest

from starloom import cli
from starloom.sinks.catalogs import publish_catalog
from tests.support import SMALL_SPEC, rows, small_catalog


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def spec(tmp_path):
    (tmp_path / "spec.json").write_text(json.dumps(asdict(SMALL_SPEC)))
    return f"--spec={tmp_path / 'spec.json'}"


def test_failed_audit_returns_nonzero_exit_code(spark, run, spec, target, capsys):
    publish_catalog(small_catalog(spark, sizes=[(1, "M"), (2, "M")]), target)
    assert run("audit", target.root, spec) == 1
    assert "sizes.unique_value (1)" in capsys.readouterr().err


def test_tidy_publishes_release_that_passes_audit(spark, run, spec, target):
    duplicate_values = [("brand", 4, "Acme", None), ("brand", 9, "Acme", None)]
    publish_catalog(
        small_catalog(
            spark, products=[(1, "A", "Acme", None, 9)], values=duplicate_values
        ),
        target,
    )
    assert run("tidy", target.root, "merge-spellings", spec) == 0
    assert run("audit", target.root, spec) == 0
    assert rows(target.current().read("product_data"), "brand_id") == [(4,)]
