"""A persistent cell index, updated incrementally per dataset, with cached calibration results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.files import signature
from nearmark.functions.sql import aggregate, with_columns
from nearmark.operators.cell_index import CELLS, MEMBERS, CellIndex
from nearmark.operators.cleaning import deduplicate_vectors
from nearmark.runtime import CheckpointedFrame, Scratch, empty_dataframe, pin
from nearmark.sinks.tables import VersionedTable
from nearmark.storage import Folder, new_generation_name


def fingerprint_sql(id_column: str) -> str:
    """Return SQL that fingerprints vectors by row count and checksum, used to detect stale derived results."""
    return f"concat(count(*), ':', coalesce(sum(CAST(xxhash64(dataset, {id_column}, embedding) AS decimal(20))), 0))"


class SavedIndex:
    """An index over the usable vectors in ``base``, persisted in ``folder`` and refreshed when opened.

    ``version`` identifies the source files of ``base``. If it is unchanged, ``base`` is not read at all. Otherwise
    ``base`` is fingerprinted and only changed datasets are reindexed. Their members are written to a new build folder,
    clustered by dataset and cell. The ``cells`` table is written last and records each dataset's active build.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, base: DataFrame, version: str
    ):
        self._spark = spark
        self._members = folder / "members"
        self._cells = VersionedTable(
            spark,
            folder / "cells",
            f"{CELLS}, state string, build string, version string",
        )
        self._probes = VersionedTable(
            spark,
            folder / "probes",
            "dataset string, basis string, probes int",
            ["dataset"],
        )
        self._current = self._read_cells(version)
        if not self._current.measures["is_current"]:
            with Scratch():
                self._cells.replace(
                    with_columns(self._updated_cells(base), version=repr(version))
                )
            self._current = self._read_cells(version)
        cells = replace(
            self._current,
            frame=self._current.gathered.drop("state", "build", "version"),
        )
        self.index = CellIndex(cells, self._read_members())

    def _read_cells(self, version: str) -> CheckpointedFrame:
        return pin(
            self._cells.read(),
            is_current=f"every(version <=> {version!r})",
            builds="collect_set(build)",
        )

    def _updated_cells(self, base: DataFrame) -> DataFrame:
        fingerprints = pin(
            aggregate(base, ["dataset"], state=fingerprint_sql("vec_id"))
        )
        unchanged_df = self._current.frame.join(
            fingerprints.as_lookup(), ["dataset", "state"], "left_semi"
        ).drop("version")
        stale = pin(
            fingerprints.frame.join(
                fingerprints.as_lookup(unchanged_df.select("dataset").distinct()),
                "dataset",
                "left_anti",
            )
        )
        if not stale.rows:
            return unchanged_df
        changed_df = pin(
            deduplicate_vectors(base.join(stale.as_lookup(), "dataset", "left_semi"))
        ).frame
        index = CellIndex.train(changed_df)
        build_id = new_generation_name()
        clustered_df = index.members.hint(
            "rebalance", "dataset", "cell"
        ).sortWithinPartitions("dataset", "cell")
        with_columns(clustered_df, build=repr(build_id)).write.parquet(
            (self._members / build_id).uri
        )
        return unchanged_df.unionByName(
            with_columns(
                index.cells.frame.join(stale.as_lookup(), "dataset"),
                build=repr(build_id),
            )
        )

    def _read_members(self) -> DataFrame:
        build_uris = [
            (self._members / build_id).uri
            for build_id in self._current.measures["builds"]
        ]
        if not build_uris:
            return empty_dataframe(self._spark, MEMBERS)
        members_df = self._spark.read.schema(f"{MEMBERS}, build string").parquet(
            *build_uris
        )
        if len(build_uris) > 1:
            active_builds_df = self._current.as_lookup(
                self._current.frame.select("dataset", "build").distinct()
            )
            members_df = members_df.join(
                active_builds_df, ["dataset", "build"], "left_semi"
            )
        return members_df.drop("build")

    def probes(
        self, queries: CheckpointedFrame, k: int, recall: float, sample_size: int
    ) -> DataFrame:
        """Return cached :meth:`CellIndex.calibrate` results, recalibrating if the base, queries or settings changed."""
        fingerprints_df = self._current.as_lookup(
            self._current.gathered.select("dataset", "state").distinct()
        )
        inputs_df = aggregate(
            queries.gathered, ["dataset"], queries=fingerprint_sql("query_id")
        ).join(fingerprints_df, "dataset")
        cache_key = signature("state", "queries", f"'{k}:{recall}:{sample_size}'")
        keys_df = inputs_df.selectExpr("dataset", f"{cache_key} AS basis")
        cached = pin(
            keys_df.join(self._probes.read(), ["dataset", "basis"], "left"),
            n_due="count_if(probes IS NULL)",
        )
        if not cached.measures["n_due"]:
            return cached.as_lookup().drop("basis")
        cache_misses_df = cached.as_lookup().where("probes IS NULL").drop("probes")
        with Scratch():
            calibrated_df = self.index.calibrate(
                queries.frame.join(cache_misses_df, "dataset", "left_semi"),
                k,
                recall,
                sample_size,
            )
            self._probes.upsert(cache_misses_df.join(calibrated_df, "dataset"))
        return cached.as_lookup(self._probes.read()).drop("basis")
