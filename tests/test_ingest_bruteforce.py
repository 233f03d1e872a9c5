"""Landing ingestion against Python's own JSON parser, document by document."""

import json
import math
import os

import duckdb

from obslayers import jobs


def _expected(tables_dir):
    docs = duckdb.sql(f"SELECT file_name, body FROM read_parquet("
                      f"'{os.path.join(tables_dir, 'landing_docs.parquet')}')").fetchall()
    out = []
    for name, body in docs:
        if body is None or body.strip() == "":
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            out.append((name, None, None, None, None, None, None, None, True))
            continue
        cur, meta = doc.get("current") or {}, doc.get("metadata") or {}

        def num(v):
            return None if v is None else float(v)
        out.append((name, meta.get("city"), meta.get("extracted_at"), cur.get("time"),
                    num(cur.get("temperature_2m")), num(cur.get("relative_humidity_2m")),
                    cur.get("is_day"), num(cur.get("snowfall")), False))
    return out


def _norm(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in rows), key=repr)


def test_ingest_matches_python_json(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    ours = [tuple(r) for r in jobs.ingest_landing_to_bronze(spark, tables).collect()]
    assert _norm(ours) == _norm(_expected(tables))
