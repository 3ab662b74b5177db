"""Releases: whole versions of the warehouse that replace each other at once.

A build writes its tables into a folder of its own. It becomes the current release by one
small marker file, so readers find either all tables of the old build or all of the new
one, and a build that stops halfway is never seen. The marker also names the version of
the input files, which tells whether a release is up to date.
"""

from __future__ import annotations

import uuid

from tripmart.sources.warehouse import Warehouse

_MARKER = "published"


class Release(Warehouse):
    """The tables of one build, each in a folder named ``table=...``."""

    def path(self, name: str) -> str:
        return f"{self.root}/table={name}"


class Releases:
    """The releases below one warehouse folder."""

    def __init__(self, wh: Warehouse):
        self.spark = wh.spark
        self.root = wh.path("releases")
        self._hadoop = wh.spark.sparkContext._jvm.org.apache.hadoop.fs

    def _files(self):
        root = self._hadoop.Path(self.root)
        return root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self) -> list[str]:
        root, files = self._files()
        return [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []

    def begin(self) -> Release:
        """A new, empty release, numbered after all others; nobody reads it before it is published."""
        numbers = [int(name.split("-")[0]) for name in self._names() if name[:1].isdigit()]
        return Release(self.spark, f"{self.root}/{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}")

    def publish(self, release: Release, inputs: str) -> None:
        """Make a finished release the current one. ``inputs`` is the version of the files it was built from."""
        _, files = self._files()
        name = release.root.rsplit("/", 1)[1]
        files.create(self._hadoop.Path(f"{self.root}/{_MARKER}={name}={inputs}"), True).close()

    def current(self, inputs: str | None = None) -> Release | None:
        """The release published last, or None; with ``inputs``, only if it was built from that version."""
        published = sorted(name.split("=")[1:] for name in self._names() if name.startswith(f"{_MARKER}="))
        if not published or inputs not in (None, published[-1][1]):
            return None
        return Release(self.spark, f"{self.root}/{published[-1][0]}")
