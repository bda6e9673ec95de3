"""Small invented stores for tests: entity documents given as Python values, written as a tables folder."""

import datetime as dt
import json
import os

from entityscope.sources.tables import SCHEMAS

NOW = dt.datetime(2024, 1, 1)


def document(entity_id, schema="Person", caption="A Name", **properties):
    return {"id": entity_id, "schema": schema, "caption": caption, "properties": {k: v if isinstance(v, list) else [v] for k, v in properties.items()}}


def sanction(entity_id, target, start="2022-03-01", issuer="us", **more):
    return document(entity_id, "Sanction", "Sanction", entity=target, country=issuer, startDate=start, **more)


def change(seq, entity, happened, arrived=None, entity_id=None):
    """An upsert of a document, or with ``entity`` None the delete of ``entity_id``."""
    text = json.dumps(entity) if entity else None
    at = dt.datetime.fromisoformat(happened)
    return seq, entity_id or entity["id"], "upsert" if entity else "delete", text, at, dt.datetime.fromisoformat(arrived) if arrived else at


def write_tables(spark, folder, store=(), changes=(), runs=(), codes=()):
    """A tables folder of documents (or raw texts with an id), changes, runs and authority codes."""
    rows = [(d["id"], "list_a", json.dumps(d), NOW, NOW) if isinstance(d, dict) else (d[0], "list_a", d[1], NOW, NOW) for d in store]
    for name, data in (("entity_store", rows), ("store_changes", list(changes)), ("report_runs", list(runs)), ("authority_codes", list(codes))):
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)
