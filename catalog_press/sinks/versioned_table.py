"""Parquet tables with atomic commits, for state that persists across runs or micro-batches."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalog_press import settings
from catalog_press.sources.folders import Folder, NewFolder


class VersionLog:
    """A commit log of numbered files in ``<location>/_versions``. The latest file lists the current ``parts``.

    Each commit writes its data part before its version file, so an interruption at any point leaves the
    previous version readable. The file also records ``progress``, an arbitrary JSON value that tells the job
    where to resume. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.root = Folder(spark, location)
        self._versions = self.root / "_versions"
        self._known = {"number": 0, "parts": [], "progress": None}
        self._own_parts: list[NewFolder] = []

    def current(self) -> dict:
        """Return the latest version. Once one is cached, probe for newer files instead of listing the folder."""
        version_number = self._known["number"] or max(
            (
                int(name.removesuffix(".json"))
                for name in self._versions.names()
                if name.endswith(".json")
            ),
            default=0,
        )
        while self._versions.has(f"{version_number + 1}.json"):
            version_number += 1
        if version_number != self._known["number"]:
            self._known = json.loads(self._versions.read_text(f"{version_number}.json"))
        return self._known

    def commit(self, part: NewFolder, **version: object) -> None:
        previous_version = self.current()
        version["number"] = previous_version["number"] + 1
        self._versions.write_text(f"{version['number']}.json", json.dumps(version))

        # Retain the previous version for in-flight readers. Delete older parts only if this run wrote them.
        for stale_part in [
            own_part
            for own_part in self._own_parts
            if own_part.name not in previous_version["parts"]
        ]:
            stale_part.release()
            self._own_parts.remove(stale_part)
        self._own_parts.append(part)


class VersionedTable:
    """A table that is fully overwritten by each commit."""

    def __init__(
        self, spark: SparkSession, location: str | os.PathLike, schema: StructType
    ):
        self.spark = spark
        self.schema = schema
        self._log = VersionLog(spark, location)

    @property
    def progress(self) -> object:
        """The progress marker of the last commit, or None if nothing has been committed."""
        return self._log.current()["progress"]

    def parts(self) -> list[str]:
        """Return the names of the part folders in the current version."""
        return list(self._log.current()["parts"])

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self._log.root.path}/{name}" for name in self.parts())
        )

    def replace(self, df: DataFrame, progress: object = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        part = NewFolder(self._log.root, "part")
        writer = df.select(*self.schema.names).to(self.schema).write.mode("append")
        writer.parquet(
            part.path, compression=settings.get_compression_codec(self.spark)
        )
        self._log.commit(part, parts=[part.name], progress=progress)
