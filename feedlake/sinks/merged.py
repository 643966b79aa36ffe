"""Tables that keep one merged state of records delivered in pieces.

A merge stores what a piece of the input says about each key, already reduced
to its best row per key and source, as Parquet files in the piece's own folder.
Merging a piece again replaces that folder, so a stopped merge is simply run
again. Reading folds all pieces by a maximum, so neither the order of the merges
nor files that several pieces hold make a difference. Counts are right only if
every piece holds whole files, so a piece that splits a file is refused.

:meth:`MergeTable.fold` turns all pieces into one, the base of a new generation, so
that reading stays as fast as on the first day. Files of earlier generations are no
longer read; they can be removed by whoever looks after the store.
"""

from __future__ import annotations

import hashlib
import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.versions import BEST, COUNT
from feedlake.stores import open_store

_BASE = "piece=base"
_SOURCES = "_sources"


class SplitSourceError(ValueError):
    """A piece holds other rows of a file than an earlier piece; nothing was merged."""


class MergeTable:
    """A merged state at one location; ``keys`` name a record and, where rows are counted, last the source it came from."""

    def __init__(self, spark: SparkSession, location: str, keys: list[str]):
        self.spark, self.location, self.keys = spark, location.rstrip("/"), keys

    def _generation(self) -> int:
        """The latest generation whose base is complete; the first one has no base."""
        filesystem, folder = open_store(self.location)
        names = (info.base_name for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)))
        numbers = sorted((int(n.partition("=")[2]) for n in names if re.fullmatch("generation=[0-9]+", n)), reverse=True)
        complete = lambda n: filesystem.get_file_info(f"{folder}/generation={n}/{_BASE}/_SUCCESS").type != fs.FileType.NotFound
        return next((n for n in numbers if complete(n)), 0)

    def merge(self, partials: DataFrame, piece: str) -> None:
        """Store one piece, named by its delivery (as a feed's day).

        Raises :class:`SplitSourceError` if another piece, or the base, holds other rows of one of its files.
        """
        generation = f"{self.location}/generation={self._generation()}"
        name = f"piece={hashlib.sha256(piece.encode()).hexdigest()[:16]}"
        if COUNT in partials.columns:
            self._check_sources(partials, generation, name)
        partials.write.mode("overwrite").parquet(f"{generation}/{name}")

    def _check_sources(self, partials: DataFrame, generation: str, name: str) -> None:
        """Compare the piece's files with those of other pieces by a digest per file, and store the digests."""
        source = self.keys[-1]
        # Only keys and counts are read for this; the versions themselves are not.
        digests = partials.groupBy(source).agg(F.sum(COUNT).alias("n"), F.bit_xor(F.xxhash64(*self.keys, COUNT)).alias("digest"))
        filesystem, folder = open_store(f"{generation}/{_SOURCES}")
        pieces = [info.base_name for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))]
        others = [f"{generation}/{_SOURCES}/{p}" for p in pieces if p.startswith("piece=") and p != name]
        if others:
            stored = self.spark.read.schema(digests.schema).parquet(*others).select(source, F.struct("n", "digest").alias("stored"))
            split = digests.join(stored, source).where(F.struct("n", "digest") != F.col("stored")).select(source).first()
            if split:
                raise SplitSourceError(f"{split[0]} was merged with other rows before; a piece must hold whole files")
        digests.write.mode("overwrite").parquet(f"{generation}/{_SOURCES}/{name}")

    def read(self) -> DataFrame:
        """The best row of each key over all pieces, with its count if the pieces have one.

        Fields that only later pieces have are NULL in earlier ones.
        """
        stored = self.spark.read.option("mergeSchema", True).parquet(f"{self.location}/generation={self._generation()}")
        return stored.groupBy(*self.keys).agg(*(F.max(c).alias(c) for c in (BEST, COUNT) if c in stored.columns))

    def fold(self) -> None:
        """Make one piece of all; a stopped run changes nothing. Nothing may be merged meanwhile."""
        now = self._generation()
        then = f"{self.location}/generation={now + 1}"
        sources = f"{self.location}/generation={now}/{_SOURCES}"
        filesystem, folder = open_store(sources)
        if filesystem.get_file_info(folder).type != fs.FileType.NotFound:
            digests = self.spark.read.option("recursiveFileLookup", True).parquet(sources)
            digests.distinct().write.mode("overwrite").parquet(f"{then}/{_SOURCES}/{_BASE}")
        self.read().write.mode("overwrite").parquet(f"{then}/{_BASE}")
