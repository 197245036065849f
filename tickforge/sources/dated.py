"""Tables that change by date and are published in versions.

A version is a small list that names the folders of each UTC date. A job writes new
folders and then publishes the next list in one step, so a reader sees all of a run or
nothing of it, and what doesn't change is never written again:

    <location>/data/run=<id>/date=<date>/*.parquet
    <location>/_versions/<number>.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.columns import ts_to_ms, utc_date
from tickforge.sources.sinks import file_system, read_text

KEPT_VERSIONS = 30
FILE_BYTES = 256 << 20


class VersionConflict(RuntimeError):
    """Another job published the version that this one prepared."""


def worth_merging(sizes: dict[str, int]) -> list[str]:
    """The folders to merge: the smallest ones, up to one larger than all before it together.

    A row is thus written again only when its folder has at least doubled, however often
    small folders arrive.
    """
    taken, total = [], 0
    for folder, size in sorted(sizes.items(), key=lambda item: (item[1], item[0])):
        if taken and size > total:
            break
        taken.append(folder)
        total += size
    return taken


class DatedTable:
    """A table of the columns in ``schema``, with a partition column ``date``.

    ``time`` names the column (a timestamp or epoch milliseconds) whose UTC date places a
    row; without one all rows lie under one date. Columns ``first_in`` and ``written_in``,
    if the schema has them, tell which versions first and last wrote a row.

    The ``keep`` latest versions stay readable. Older ones are removed with the folders
    that only they name, as far as this object wrote them; those of earlier runs are
    left to whoever looks after the storage, and no remaining version names a missing
    folder.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str, time: str | None = None, keep: int = KEPT_VERSIONS):
        self.spark, self.location, self.time, self.keep = spark, location.rstrip("/"), time, keep
        self.schema = f"{schema}, date date"
        self._fields = spark.createDataFrame([], self.schema).schema
        self._written: set[str] = set()

    @property
    def columns(self) -> list[str]:
        """The columns that a writer gives, without the date."""
        return self._fields.names[:-1]

    def _fs(self, path: str):
        return file_system(self.spark, f"{self.location}/{path}")

    # -- reading -------------------------------------------------------------

    def versions(self) -> list[int]:
        """The numbers of the readable versions, oldest first."""
        path, fs = self._fs("_versions")
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def _list(self, version: int | None) -> dict:
        version = version or max(self.versions(), default=None)
        if version is None:
            return {"folders": {}, "batches": {}}
        return json.loads(read_text(self.spark, f"{self.location}/_versions/{version}.json"))

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """The folders of each date in a version, by default the latest."""
        return self._list(version)["folders"]

    def read(self, version: int | None = None, dates: Iterable | None = None, first: str | None = None, last: str | None = None) -> DataFrame:
        """A version's rows, by default the latest's: of all dates, of those given, or from ``first`` to ``last``."""
        wanted = None if dates is None else {str(date) for date in dates}
        paths = [
            f"{self.location}/data/{folder}"
            for date, folders in self.folders(version).items() for folder in folders
            if (wanted is None or date in wanted) and (first is None or date >= first) and (last is None or date <= last)
        ]
        if not paths:
            return self.spark.createDataFrame([], self._fields)
        return self.spark.read.schema(self._fields).option("basePath", f"{self.location}/data").parquet(*paths).drop("run")

    def files(self, version: int | None = None) -> dict[str, tuple[int, int]]:
        """How many data files each date has, and their bytes."""
        found = {}
        for date, folders in self.folders(version).items():
            sizes = [size for folder in folders for size in self._sizes(folder)]
            found[date] = len(sizes), sum(sizes)
        return found

    def _sizes(self, folder: str) -> list[int]:
        path, fs = self._fs(f"data/{folder}")
        return [status.getLen() for status in fs.listStatus(path) if status.getPath().getName()[0] not in "._"]

    # -- writing -------------------------------------------------------------

    def _day(self) -> Column:
        if self.time is None:
            return F.date_from_unix_date(F.lit(0))
        return utc_date(ts_to_ms(self.time) if self._fields[self.time].dataType.typeName() == "timestamp" else self.time)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows, which have their date, to folders of their own: date -> folder."""
        run = f"run={uuid.uuid4().hex}"
        rows.select(self._fields.names).write.partitionBy("date").parquet(f"{self.location}/data/{run}")
        path, fs = self._fs(f"data/{run}")
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        found = {name.removeprefix("date="): f"{run}/{name}" for name in names if name.startswith("date=")}
        self._written |= {f"data/{folder}" for folder in found.values()}
        return found

    def _commit(self, change: Callable[[dict], dict], version: int | None = None) -> int:
        """Publish the latest list with ``change`` made to it, as ``version`` or else as the next that is free."""
        while True:
            latest = max(self.versions(), default=0)
            number = version or latest + 1
            content = change(self._list(latest or None))
            (target, fs), (draft, _) = self._fs(f"_versions/{number}.json"), self._fs(f"_versions/{uuid.uuid4().hex}.draft")
            stream = fs.create(draft)
            stream.write(json.dumps(content).encode())
            stream.close()
            # A rename is one step and doesn't replace a file that exists.
            if not fs.exists(target) and fs.rename(draft, target):
                self._written.add(f"_versions/{number}.json")
                self.remove_old(self.keep)
                return number
            fs.delete(draft, False)
            if version is not None:
                raise VersionConflict(f"version {version} of {self.location} was published by another job")

    def publish(self, rows: DataFrame) -> int:
        """Replace the dates that occur in ``rows`` by those rows; returns the new version's number.

        Rows with NULL in ``first_in`` or ``written_in`` get the new number there. If another
        job publishes meanwhile, this one fails and changes nothing.
        """
        version = max(self.versions(), default=0) + 1
        marks = {name: F.coalesce(F.col(name), F.lit(version)) if name in rows.columns else F.lit(version) for name in ("first_in", "written_in") if name in self._fields.names}
        fresh = self._write(rows.withColumns({**marks, "date": self._day()}).repartition("date"))
        return self._commit(lambda old: {**old, "folders": old["folders"] | {date: [folder] for date, folder in fresh.items()}}, version)

    def append(self, rows: DataFrame, writer: str | None = None, batch: int | None = None) -> bool:
        """Add rows, written by the tasks that made them. Other jobs may publish at the same time.

        ``writer`` and ``batch`` name a micro-batch: one that is in the table already, or older
        than the writer's latest, is left out, so a repeated batch adds nothing. Returns
        whether anything was added.
        """
        if writer is not None and self._list(None)["batches"].get(writer, -1) >= batch:
            return False
        fresh = self._write(rows.withColumn("date", self._day()))

        def add(old: dict) -> dict:
            folders = {date: old["folders"].get(date, []) + ([fresh[date]] if date in fresh else []) for date in old["folders"].keys() | fresh.keys()}
            return {"folders": folders, "batches": old["batches"] | ({writer: batch} if writer is not None else {})}

        if fresh or writer is not None:
            self._commit(add)
        return bool(fresh)

    def merge(self, order: list[str], everything: bool = False, reduce: Callable[[DataFrame], DataFrame] | None = None) -> int | None:
        """Merge small folders of each date into one, with files of about FILE_BYTES sorted by ``order``.

        Merges what ``worth_merging`` names, or with ``everything`` all folders of each date that
        has more files than its size needs. ``reduce`` may drop rows that newer ones replace.
        Other jobs may append meanwhile: what they add stays beside the merged folder.
        Returns the new version, or None if there was nothing to merge.
        """
        due, tasks = {}, {}
        for date, folders in self.folders().items():
            sizes = {folder: self._sizes(folder) for folder in folders}
            chosen = folders if everything else worth_merging({folder: sum(size) for folder, size in sizes.items()})
            count, size = (f([n for folder in chosen for n in sizes[folder]]) for f in (len, sum))
            if count > 1 + size // FILE_BYTES:
                due[date], tasks[date] = chosen, 1 + size // FILE_BYTES
        if not due:
            return None
        paths = [f"{self.location}/data/{folder}" for folders in due.values() for folder in folders]
        rows = self.spark.read.schema(self._fields).option("basePath", f"{self.location}/data").parquet(*paths).drop("run")
        # One file per date and part; a date's number of parts follows from its size.
        parts = self.spark.createDataFrame(list(tasks.items()), "day string, parts int")
        counted = (reduce(rows) if reduce else rows).join(F.broadcast(parts), F.col("date").cast("string") == F.col("day"))
        dealt = counted.withColumn("part", F.pmod(F.xxhash64(*order), F.col("parts"))).repartition("date", "part")
        fresh = self._write(dealt.sortWithinPartitions("date", *order))

        def swap(old: dict) -> dict:
            folders = dict(old["folders"])
            for date, merged in due.items():
                if not set(merged) <= set(folders.get(date, [])):
                    raise VersionConflict(f"another job changed {date} of {self.location} during the merge")
                folders[date] = ([fresh[date]] if date in fresh else []) + [folder for folder in folders[date] if folder not in merged]
            return {**old, "folders": folders}

        return self._commit(swap)

    def remove_old(self, keep: int) -> None:
        """Remove all but the ``keep`` latest versions, and the folders that no remaining version names."""
        versions = self.versions()
        old = [version for version in versions[:-keep] if f"_versions/{version}.json" in self._written]
        if not old:
            return
        named = lambda some: {f"data/{folder}" for version in some for folders in self.folders(version).values() for folder in folders}
        unneeded = (named(old) & self._written) - named(set(versions) - set(old))
        for name in [f"_versions/{version}.json" for version in old] + sorted(unneeded):
            path, fs = self._fs(name)
            fs.delete(path, True)
            self._written.discard(name)
