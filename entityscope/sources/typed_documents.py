"""The store with its documents already parsed, as typed columns.

Parsing is the costly step of every job over the store, and a join of records
with their targets needs the documents twice.  So they are parsed once and
written as typed columns in small row groups: later scans read only the columns
they need, with all cores.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from entityscope.operators.documents import SANCTION_PROPERTIES, documents
from entityscope.session import work_path
from entityscope.sources import sinks
from entityscope.sources.tables import read_store, table_path

PROPERTIES = SANCTION_PROPERTIES | {
    "flag": "flag", "owner": "owner", "asset": "asset", "director": "director", "organization": "organization",
    "person": "person", "relative": "relative", "agent": "agent", "client": "client",
}
ROW_GROUP_BYTES = 4 * 1024 * 1024


def typed_documents(store: DataFrame, path: str, keep=("id", "dataset")) -> DataFrame:
    """Parse ``store``, write the documents to ``path`` and return them as read from there.

    Columns: those of ``keep``, ``schema, caption`` and one string list per entry of
    ``PROPERTIES``, null where the property is missing or not a list of strings.
    """
    docs = documents(store, PROPERTIES, keep)
    sinks.publish(docs, path, options={"parquet.block.size": str(ROW_GROUP_BYTES)})
    return store.sparkSession.read.schema(docs.schema).parquet(path)


def kept_documents(store: DataFrame, path: str) -> DataFrame:
    """The documents of ``store`` from ``path``, parsed and written there when it does not exist."""
    if not sinks.exists(store.sparkSession, path):
        return typed_documents(store, path)
    return store.sparkSession.read.schema(documents(store, PROPERTIES).schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed store of a tables folder.

    The parsed copy is kept under the work folder and used again for as long as
    the files of the store stay the same.
    """
    files = sinks.file_states(spark, table_path(tables_dir, "entity_store"))
    path = work_path(spark, "documents", hashlib.sha1(repr(files).encode()).hexdigest())
    return kept_documents(read_store(spark, tables_dir), path)
