"""Request classification on the real tables against a plain-Python reading."""

import json
import os

import duckdb
import pytest

from rivulet.sources import requests as req

ROUTES = req.DEFAULT_ROUTES


def python_verdict(route, body):
    """(reason, key, message) by Python's json module, first reason that applies."""
    if route not in ROUTES:
        return "unknown_route", None, None
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "not_json_object", None, None
    k, m = obj.get("key"), obj.get("message")
    if k is None or m is None:
        return "missing_field", None, None
    if isinstance(k, (dict, list)) or isinstance(m, (dict, list)):
        return "bad_type", None, None

    def text(v):
        return ("true" if v else "false") if isinstance(v, bool) else str(v)

    return None, text(k), text(m)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_classification_matches_python(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip(f"{sub} not present")
    rows = duckdb.connect().execute(
        f"SELECT request_id, route, body FROM read_parquet('{folder}/publish_requests.parquet')").fetchall()
    got = {r.request_id: (r.reason, r.key, r.message) for r in
           req.classify_requests(spark.read.parquet(f"{folder}/publish_requests.parquet")).collect()}
    for rid, route, body in rows:
        assert got[rid] == python_verdict(route, body), (route, body)
