"""Changes to a stored model: several tables at once, or none of them.

A change writes new files beside the old ones and then a manifest, the list of files that each
table consists of from now on. Publishing the version makes all tables change together. Files
that hold no changed row are listed again instead of being copied, and a version that was
never published is never read, so a run that stops half-way can simply be started anew.

The manifest also carries notes, such as the last id given out or how far a stream has come.
They change together with the tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFESTS = "_manifests"
PUBLISHED = "_published"
# Of the files of a model: its long tables of ids and values take much less room than by default.
COMPRESSION = "zstd"
PARTITIONING = {"measure": ["metric_id"]}
# Files that a task may keep open while it writes a partitioned table: more than there are metrics.
OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
#: Note of a survey model: the largest assessment id ever given out. Answers may leave the
#: model, their ids don't come back.
LAST_ID = "last_assessment_id"


class StaleVersionError(RuntimeError):
    """Another change was published since the version that this one started from."""


@dataclass(frozen=True)
class Manifest:
    """``tables``: files or folders of each table, relative to the model's folder; a table that
    isn't listed lies in the version's own folder. ``notes``: small values kept with them."""

    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class TableChange:
    """Rows to take out of a table, by the columns of ``gone`` (at most one row for each of
    their values), and rows to add."""

    added: DataFrame
    gone: DataFrame | None = None


def hadoop_path(spark: SparkSession, path: str):
    """A path with its file system, whatever store it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def new_load_id() -> str:
    """Ids sort by the time at which they were made."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """While it lasts, a task that writes a partitioned table keeps one file open for each
    partition. Otherwise it first sorts its rows by partition, and an answer has some 30 measures:
    they take far more memory than the answers they come from, or are spilled to disk."""
    before = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(OPEN_FILES, int(before)))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, before)


def current_version(spark: SparkSession, target: str) -> str | None:
    """The id of the newest published version of ``target``, or None when there is no model."""
    fs, folder = hadoop_path(spark, f"{target}/{PUBLISHED}")
    if not fs.exists(folder):
        return None
    return max((marker.getPath().getName() for marker in fs.listStatus(folder)), default=None)


def read_manifest(spark: SparkSession, target: str, load_id: str) -> Manifest:
    """The manifest of a version; a full load has none, as its own folder holds all tables."""
    fs, path = hadoop_path(spark, f"{target}/{MANIFESTS}/{load_id}.json")
    if not fs.exists(path):
        return Manifest()
    return Manifest(**json.loads(spark.read.text(path.toString(), wholetext=True).first()[0]))


def read_table(spark: SparkSession, target: str, load_id: str, name: str, manifest: Manifest | None = None) -> DataFrame:
    paths = (manifest or read_manifest(spark, target, load_id)).tables.get(name)
    if paths is None:
        return spark.read.parquet(f"{target}/v={load_id}/{name}")
    by_root: dict[str, list[str]] = {}
    for path in paths:
        root = f"{target}/{path[: path.index(f'/{name}') + 1 + len(name)]}"
        by_root.setdefault(root, []).append(f"{target}/{path}")
    return reduce(DataFrame.unionByName, [spark.read.option("basePath", root).parquet(*found) for root, found in by_root.items()])


def _own_tables(spark: SparkSession, target: str, load_id: str) -> dict[str, list[str]]:
    """The tables in a version's own folder. Names with a slash are one folder deeper, in
    folders that begin with an underscore."""
    fs, folder = hadoop_path(spark, f"{target}/v={load_id}")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    for name in [n for n in names if n.startswith("_")]:
        names.remove(name)
        names += [f"{name}/{s.getPath().getName()}" for s in fs.listStatus(hadoop_path(spark, f"{target}/v={load_id}/{name}")[1])]
    return {name: [f"v={load_id}/{name}"] for name in names}


def table_names(spark: SparkSession, target: str, load_id: str) -> set[str]:
    return {*_own_tables(spark, target, load_id), *read_manifest(spark, target, load_id).tables}


def publish(spark: SparkSession, target: str, load_id: str) -> None:
    """Make a written version the one that readers see, in one step."""
    fs, marker = hadoop_path(spark, f"{target}/{PUBLISHED}/{load_id}")
    fs.create(marker, False).close()


def change_tables(spark: SparkSession, target: str, changes: dict[str, TableChange], notes: dict | None = None) -> str:
    """Apply changes to the newest version of a model and publish the result as the next one.

    A table that is new to the model starts with its added rows. Tables without a change stay
    as they are. Only files that hold a row to take out are rewritten."""
    base = current_version(spark, target)
    if base is None:
        raise FileNotFoundError(f"no model has been published in {target}")
    before = read_manifest(spark, target, base)
    load_id = new_load_id()
    relative = lambda uri: "v=" + unquote(uri).rsplit("/v=", 1)[1]
    tables = _own_tables(spark, target, base) | before.tables
    writers = []
    for name, change in changes.items():
        kept, rows = tables.get(name, []), change.added
        if kept and change.gone is not None and not change.gone.isEmpty():
            stored = read_table(spark, target, base, name, before)
            files = {relative(uri) for uri in stored.inputFiles()}
            keys = change.gone.columns
            holding = stored.select(*keys, F.input_file_name().alias("_file")).join(change.gone, keys, "left_semi")
            touched = {relative(r["_file"]) for r in holding.select("_file").distinct().collect()}
            if touched:
                old = read_table(spark, target, base, name, Manifest({name: sorted(touched)}))
                rows = old.join(change.gone, keys, "left_anti").select(*rows.columns).unionByName(rows)
                kept = sorted(files - touched)
        writers.append((rows.write.option("compression", COMPRESSION).partitionBy(*PARTITIONING.get(name, [])), f"{target}/v={load_id}/{name}"))
        tables[name] = [*kept, f"v={load_id}/{name}"]
    with open_partitions(spark), ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda task: task[0].parquet(task[1]), writers))
    manifest = Manifest(tables, before.notes | (notes or {}))
    fs, path = hadoop_path(spark, f"{target}/{MANIFESTS}/{load_id}.json")
    out = fs.create(path, False)
    out.write(bytearray(json.dumps(vars(manifest)).encode()))
    out.close()
    if current_version(spark, target) != base:
        raise StaleVersionError(f"{target} changed while version {load_id} was being written; run the change again")
    publish(spark, target, load_id)
    return load_id
