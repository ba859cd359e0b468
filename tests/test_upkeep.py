"""Compacted tables and the inventory of log fields."""

import json
import os
from collections import defaultdict

import pytest
from tunestar.plans import quality


def test_fields_of_a_record():
    line = '{"a": 1, "a": "1", "b": {"c d": {"e": null}, "f": [{"g": 1}]}, "": true, "n": -1.5e3}'
    assert quality.record_fields(line) == [
        ("", "boolean"), ("a", "number"), ("a", "text"), ("b", "object"), ("b.c d", "object"), ("b.c d.e", "null"),
        ("b.f", "array"), ("n", "number")]
    for bad in (None, "", "[1]", "1", '{"a": NaN}', '{"a": 1} x', '{"a": 1', "[" * 100_000, '{"a": ' + "9" * 5000 + "}x"):
        assert quality.record_fields(bad) == []
    assert quality.record_fields('{"a": ' + "9" * 5000 + "}") == [("a", "number")]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_inventory_of_log_lines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = defaultdict(list)
    for r in spark.read.parquet(os.path.join(data_dir, "log_lines.parquet")).collect():
        try:
            record = json.loads(r["line"])
        except ValueError:
            continue
        for key, value in record.items():
            inner = {f"{key}.{k}": v for k, v in value.items()} if isinstance(value, dict) else {}
            for name, v in {key: value, **inner}.items():
                kind = {bool: "boolean", str: "text", dict: "object", list: "array", type(None): "null"}.get(type(v), "number")
                files[name, kind].append(r["file"])
    got = {(r["field"], r["kind"]): tuple(r)[2:] for r in quality.log_field_inventory(spark, data_dir).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in files.items()}
