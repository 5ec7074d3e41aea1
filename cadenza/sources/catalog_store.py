"""Versioned catalog store on any Hadoop-compatible file system.

Layout under a root folder:

    tables/<table>/v<version>-<token>/   Parquet files of one table, or of some of its parts
    _versions/<version>.json             manifest

The tables that a load changes are dealt into parts by their key, each part in folders of its
own: by the hash of the key, or by the year for the yearly summary. The manifest lists the folders
of every part, so a version writes only the parts it changes and refers to all others where they
lie. New rows of a part go into a folder beside its older ones, until there are `MAX_FOLDERS` and
they are joined.

A version becomes visible only when its manifest exists, and the manifest is
written after every table of the version. A failed run therefore leaves no
visible trace, and the previous version stays readable throughout. Tables a
version does not change are referenced from the earlier version instead of
being copied. Of several writers that race for one version number, one creates the
manifest and the others fail.

The manifest also records progress (for example the last applied feed file
or stream batch), so a restarted stream resumes exactly after the last
published increment.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas

# Tables whose files are sorted on write, so Parquet min/max statistics let
# scans skip files (the role of the secondary indexes of a row store).
_SORT_ON_WRITE = {
    "album_artist": ["artist_id", "album_id"],
    "track_artist": ["artist_id", "track_id"],
    "artist_album_count_year": ["release_year", "album_count"],
    "like_event": ["created_at", "id"],
    "like_hour": ["hour", "track_id"],
    "like_reject": ["event_id"],
}
# Tables partitioned by a column so that filters on it prune folders.
_PARTITION_BY = {"artist_album_count_year": "release_year"}
# Tables dealt into parts by the hash of a column. Rows that are looked up together lie together.
_DEAL_BY = {
    "artist": "name_key", "album": "album_key", "track": "track_hash", "album_artist": "album_id",
    "track_artist": "track_id", "track_lyrics": "track_id", "audio_feature": "track_id",
}
_PART = "_part"
# Parts of a table. A part is rewritten as a whole, so large catalogs want more of them, such that
# one holds about a gigabyte.
DEFAULT_PARTS = 8
MAX_FOLDERS = 8


# Table folders and manifests that this process has written; only these may it delete.
_made: set[str] = set()


@dataclass(frozen=True)
class Manifest:
    """A published version.

    `tables` maps a table to its folder, to a list of folders if it only grows, or, if it is dealt
    into parts, to {"parts": number of parts, "folders": {part: [folder, ...]}}. `last_ids` holds the
    largest id that a table has ever given.
    """

    version: int
    tables: dict[str, str | list[str] | dict]
    progress: dict = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "tables": self.tables, "progress": self.progress,
                           "last_ids": self.last_ids}, sort_keys=True)

    def folders(self, name: str) -> list[str]:
        """All folders of a table in this version."""
        return _folders(self.tables.get(name))


def _folders(entry: str | list[str] | dict | None, parts: set[str] | None = None) -> list[str]:
    if isinstance(entry, dict):
        return [f for part, rels in entry["folders"].items() if parts is None or part in parts for f in rels]
    return [] if entry is None else [entry] if isinstance(entry, str) else list(entry)


def _versions_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for a path."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _create_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a file with its whole content in one step, or fail if it exists.

    The content goes to a file of its own first. On a local disk a link gives it its name; on
    HDFS and stores like it a rename does, which never replaces a file.
    """
    fs, target = _file_system(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":
            nio = spark._jvm.java.nio.file.Path
            spark._jvm.java.nio.file.Files.createLink(nio.of(fs.makeQualified(target).toUri()),
                                                      nio.of(fs.makeQualified(draft).toUri()))
            return
        if fs.exists(target) or not fs.rename(draft, target):
            raise FileExistsError(f"another writer published {path}")
    except Py4JJavaError as e:
        raise FileExistsError(f"another writer published {path}") from e
    finally:
        fs.delete(draft, False)


def _manifest_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of all manifests, oldest first; a listing of names, without reading any."""
    fs, folder = _file_system(spark, _versions_dir(root))
    if not fs.exists(folder):
        return []
    return sorted(str(f.getPath()) for f in fs.listStatus(folder) if str(f.getPath()).endswith(".json"))


def _read_manifest(spark: SparkSession, path: str) -> Manifest:
    d = json.loads(spark.read.text(path, wholetext=True).first()[0])
    return Manifest(int(d["version"]), dict(d["tables"]), dict(d.get("progress") or {}), dict(d.get("last_ids") or {}))


def list_manifests(spark: SparkSession, root: str) -> list[Manifest]:
    """All published manifests, oldest first."""
    return [_read_manifest(spark, p) for p in _manifest_files(spark, root)]


def latest_manifest(spark: SparkSession, root: str) -> Manifest | None:
    """The newest published version, or None for an empty store; opens only its manifest."""
    files = _manifest_files(spark, root)
    return _read_manifest(spark, files[-1]) if files else None


def _part_of(name: str, parts: int, column: str | None = None) -> Column:
    """The part a row of a dealt table belongs to, from its dealing column or one like it."""
    if name in _PARTITION_BY:
        return F.col(column or _PARTITION_BY[name])
    return F.pmod(F.xxhash64(column or _DEAL_BY[name]), F.lit(parts)).cast("int")


def write_table(df: DataFrame, path: str, name: str, parts: int = DEFAULT_PARTS) -> None:
    """Write one table with its layout: sorted within files, dealt into parts if declared."""
    _made.add(_plain(path))
    sort_cols = _SORT_ON_WRITE.get(name, [])
    out, by = df, []
    if name in _DEAL_BY or name in _PARTITION_BY:
        by = [_PARTITION_BY.get(name, _PART)]
        # A part goes to one task, or to several if it is large.
        out = out.withColumn(by[0], _part_of(name, parts)).hint("rebalance", *by)
    if by or sort_cols:
        out = out.sortWithinPartitions(*by, *sort_cols)
    writer = out.write.mode("errorifexists")
    (writer.partitionBy(*by) if by else writer).parquet(path)


class VersionBuilder:
    """Builds the next version table by table; nothing is visible until `commit`.

    `put` writes a whole table into the version's own folder and returns it read
    back with the fixed schema, so later steps of the same job reuse the
    written files instead of recomputing the table (and lineage is cut).
    `add_rows`, `replace_parts` and `change_rows` touch only some parts of a dealt table.
    """

    def __init__(self, spark: SparkSession, root: str, base: Manifest | None = None,
                 use_latest: bool = True, parts: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        current = base if base is not None else (latest_manifest(spark, self.root) if use_latest else None)
        self.base = current
        self.version = (current.version if current else 0) + 1
        self.paths: dict[str, str | list[str] | dict] = dict(current.tables) if current else {}
        self.last_ids: dict[str, int] = dict(current.last_ids) if current else {}
        self.parts = parts or DEFAULT_PARTS
        self._written: dict[str, list[str]] = {}
        self._lock = threading.Lock()

    def _write(self, name: str, df: DataFrame, parts: int) -> dict[str, list[str]]:
        """Write rows of a dealt table into a new folder; its subfolder for each part."""
        rel = f"tables/{name}/v{self.version:08d}-{uuid.uuid4().hex[:8]}"
        write_table(df, f"{self.root}/{rel}", name, parts)
        fs, folder = _file_system(self.spark, f"{self.root}/{rel}")
        names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
        return {n.split("=", 1)[1]: [f"{rel}/{n}"] for n in sorted(names) if "=" in n}

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this version (safe to call from several threads)."""
        if name in _DEAL_BY or name in _PARTITION_BY:
            folders = self._write(name, df, self.parts)
            entry = {"parts": self.parts, "folders": folders}
        else:
            entry = f"tables/{name}/v{self.version:08d}-{uuid.uuid4().hex[:8]}"
            write_table(df, f"{self.root}/{entry}", name)
        with self._lock:
            self.paths[name] = entry
            self._written[name] = _folders(entry)
            self.last_ids.pop(name, None)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add a folder to an append-only table; returns just the appended rows."""
        rel = f"tables/{name}/part-v{self.version:08d}-{uuid.uuid4().hex[:8]}"
        write_table(df, f"{self.root}/{rel}", name)
        with self._lock:
            prior = self.paths.get(name) or []
            self.paths[name] = [*([prior] if isinstance(prior, str) else prior), rel]
            self._written[name] = [*self._written.get(name, []), rel]
        return _read_table(self.spark, self.root, name, rel)

    def clear(self, name: str) -> None:
        """Empty an append-only table in this version (its folders stay for older versions)."""
        self.paths[name] = []

    # ---- dealt tables: work on some parts only ----

    def part(self, name: str, column: str | None = None) -> Column:
        """The part of a dealt table that holds a key; `column` names the key, if not as in the table."""
        return _part_of(name, self.paths[name]["parts"], column)

    def parts_of(self, name: str, rows: DataFrame) -> set[str]:
        """The parts of a dealt table that hold rows with these keys."""
        return {str(r[0]) for r in rows.select(self.part(name)).distinct().collect() if r[0] is not None}

    def read_parts(self, name: str, parts: set[str]) -> DataFrame:
        """The rows of some parts of a dealt table."""
        return _read_folders(self.spark, self.root, name, _folders(self.paths[name], parts))

    def add_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a dealt table beside those it has; returns just the added rows."""
        entry = self.paths[name]
        new = self._write(name, df, entry["parts"])
        folders = entry["folders"] | {p: entry["folders"].get(p, []) + rels for p, rels in new.items()}
        full = {p for p in new if len(folders[p]) > MAX_FOLDERS}
        self._keep(name, folders, new)
        if full:
            self.replace_parts(name, self.read_parts(name, full), full)
        return _read_folders(self.spark, self.root, name, _folders({"folders": new}))

    def replace_parts(self, name: str, df: DataFrame, parts: set[str]) -> None:
        """Write some parts of a dealt table anew; `df` holds all their rows."""
        entry = self.paths[name]
        new = self._write(name, df, entry["parts"])
        self._keep(name, {p: rels for p, rels in entry["folders"].items() if p not in parts} | new, new)
        writes = {f.rsplit("/", 1)[0] for f in _folders(self.paths[name])}
        if name in _PARTITION_BY and len(writes) > MAX_FOLDERS:  # each write is a scan of its own
            self.put(name, self.read(name))

    def _keep(self, name: str, folders: dict[str, list[str]], new: dict[str, list[str]]) -> None:
        with self._lock:
            self.paths[name] = self.paths[name] | {"folders": folders}
            self._written[name] = self._written.get(name, []) + _folders({"folders": new})

    def change_rows(self, name: str, keys: DataFrame, on: str, change: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Change, or with `change` None remove, the rows whose column `on` is among `keys`.

        Only folders that hold such rows are written anew; with a dealt table, whole parts. `keys` has
        one column of that name. Returns the number of rows concerned.
        """
        folders = self.manifest_folders(name)
        if not folders:
            return 0
        file = F.col("_metadata.file_path").alias("_file")
        rows = _read_folders(self.spark, self.root, name, folders, file)
        counts = rows.join(keys, on, "left_semi").groupBy("_file").count().collect()
        held = {f for f in folders if any(f"/{f}/" in r[0].replace("%3D", "=") for r in counts)}
        if not held:
            return 0

        def changed(rows: DataFrame) -> DataFrame:
            kept = rows.join(keys, on, "left_anti").select(*rows.columns)
            return kept if change is None else kept.unionByName(change(rows.join(keys, on, "left_semi")).select(*rows.columns))

        entry = self.paths[name]
        if isinstance(entry, dict):
            parts = {p for p, rels in entry["folders"].items() if held & set(rels)}
            self.replace_parts(name, changed(self.read_parts(name, parts)), parts)
        else:
            self.paths[name] = [f for f in folders if f not in held]
            self.append(name, changed(_read_folders(self.spark, self.root, name, sorted(held))))
        return sum(r[1] for r in counts)

    def manifest_folders(self, name: str) -> list[str]:
        """All folders of a table as this version will publish it."""
        return _folders(self.paths.get(name))

    def written(self, name: str) -> DataFrame:
        """The rows of a table that lie in folders written for this version and still part of it."""
        current = set(_folders(self.paths.get(name)))
        return _read_folders(self.spark, self.root, name, [f for f in self._written.get(name, []) if f in current])

    def read(self, name: str) -> DataFrame:
        """A table as this version will publish it (written or carried over)."""
        return _read_table(self.spark, self.root, name, self.paths.get(name))

    def commit(self, progress: dict | None = None) -> Manifest:
        # progress that this version says nothing about still holds
        known = dict(self.base.progress) if self.base else {}
        manifest = Manifest(self.version, dict(self.paths), known | dict(progress or {}), dict(self.last_ids))
        # The manifest is the commit point: of several writers of one version one succeeds.
        path = f"{_versions_dir(self.root)}/{self.version:08d}.json"
        _create_once(self.spark, path, manifest.to_json())
        _made.add(_plain(path))
        return manifest


def expire_versions(spark: SparkSession, root: str, keep: int, grace_hours: float = 24) -> tuple[list[int], list[str]]:
    """Free the space of all versions but the newest `keep`, and of loads that failed.

    Deletes only what this process has written itself: a long-running stream tidies up after itself.
    Versions of earlier runs stay. Returns the versions deleted, and the folders that no version uses
    but that another run wrote, for an operator to look at.

    Folders that no version ever named may belong to a load that is still running. They go once
    nothing in them is younger than `grace_hours`, which must exceed the longest load. Manifests go
    first, so no reader can open a version whose files are going.
    """
    if keep < 1:
        raise ValueError("at least one version must be kept")
    root = root.rstrip("/")
    manifests = {path: _read_manifest(spark, path) for path in _manifest_files(spark, root)}
    old = [path for path in list(manifests)[:-keep] if _plain(path) in _made]
    for path in old:
        fs, target = _file_system(spark, path)
        fs.delete(target, False)
    expired = [manifests.pop(path) for path in old]
    used, once_used = ({f for m in some for name in m.tables for f in m.folders(name)} for some in (manifests.values(), expired))
    leftovers = []
    oldest = (time.time() - grace_hours * 3600) * 1000
    fs, tables = _file_system(spark, f"{root}/tables")
    for table in fs.listStatus(tables) if fs.exists(tables) else []:
        for write in fs.listStatus(table.getPath()):
            rel = f"tables/{table.getPath().getName()}/{write.getPath().getName()}"
            inside = {f"{rel}/{f.getPath().getName()}": f for f in fs.listStatus(write.getPath()) if "=" in f.getPath().getName()}
            idle = {rel: write} if not {rel, *inside} & used else {name: f for name, f in inside.items() if name not in used}
            for name, folder in idle.items() if rel not in used else []:
                published = any(f == name or f.startswith(f"{name}/") for f in once_used)
                if not published and _newest(fs, folder) >= oldest:
                    continue
                if _plain(f"{root}/{rel}") in _made:
                    fs.delete(folder.getPath(), True)
                else:
                    leftovers.append(name)
    return [m.version for m in expired], leftovers


def _newest(fs, folder) -> int:
    """The latest modification time, in milliseconds, of a folder and of what lies directly in it."""
    return max([folder.getModificationTime(), *[f.getModificationTime() for f in fs.listStatus(folder.getPath())]])


def _plain(path: str) -> str:
    """A path as this module writes it, whether or not a file system has put its scheme before it."""
    return path.removeprefix("file:")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            progress: dict | None = None, base: Manifest | None = None,
            appends: dict[str, DataFrame] | None = None) -> Manifest:
    """Write `tables` as the next version; other tables of `base` are carried over.

    `tables` replace a table as a whole. `appends` add a new folder to an
    append-only table (such as the like event log), so earlier folders are
    never rewritten. `base` defaults to the latest version. Returns the
    published manifest.
    """
    vb = VersionBuilder(spark, root, base)
    for name, df in tables.items():
        vb.put(name, df)
    for name, df in (appends or {}).items():
        vb.append(name, df)
    return vb.commit(progress)


def read_version(spark: SparkSession, root: str, manifest: Manifest | None = None,
                 names: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables of a version (default: the latest), with the catalog's fixed schemas."""
    m = manifest if manifest is not None else latest_manifest(spark, root)
    if m is None:
        raise FileNotFoundError(f"no published catalog version under {root}")
    root = root.rstrip("/")
    wanted = names or list(m.tables)
    return {n: _read_table(spark, root, n, m.tables.get(n)) for n in wanted}


def differing_rows(spark: SparkSession, root: str, name: str, old: Manifest, new: Manifest) -> tuple[DataFrame, DataFrame]:
    """The rows of a table in folders that only `old` uses, and in those that only `new` uses.

    All other rows are the same in both versions and are not read.
    """
    before, after = old.folders(name), new.folders(name)
    return (_read_folders(spark, root.rstrip("/"), name, [f for f in before if f not in set(after)]),
            _read_folders(spark, root.rstrip("/"), name, [f for f in after if f not in set(before)]))


def _read_table(spark: SparkSession, root: str, name: str, entry: str | list[str] | dict | None) -> DataFrame:
    return _read_folders(spark, root, name, _folders(entry))


def _read_folders(spark: SparkSession, root: str, name: str, rels: list[str], *extra: Column) -> DataFrame:
    schema = schemas.CATALOG_TABLES[name]
    columns = [*schema.fieldNames(), *extra]
    if not rels:
        return spark.createDataFrame([], schema)
    if name not in _PARTITION_BY:
        return spark.read.schema(schema).parquet(*[f"{root}/{r}" for r in rels]).select(*columns)
    # The partition column lies in the folder names, below the folder of each write.
    writes: dict[str, list[str]] = {}
    for rel in rels:
        writes.setdefault(rel.rsplit("/", 1)[0], []).append(f"{root}/{rel}")
    frames = [spark.read.schema(schema).option("basePath", f"{root}/{base}").parquet(*paths).select(*columns)
              for base, paths in writes.items()]
    return reduce(DataFrame.unionByName, frames)
