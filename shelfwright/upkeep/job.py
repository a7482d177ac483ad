"""Define an incremental job and run it over newly landed source files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from shelfwright.files import HadoopPath
from shelfwright.plans.stages import Stages
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sinks.compaction import compact
from shelfwright.sinks.target import Reducer, Table, Target
from shelfwright.sources.shop import Sources, list_files, read_files


@dataclass(frozen=True, eq=False)
class Upkeep:
    """An output table and the logic for merging new source rows into it.

    Attributes:
        feeds: The source tables that are read incrementally. All others are read in full.
        merge: Writes the changes for one batch. Its stages see only the batch's feed rows.
        bookkeeping: Internal columns of the table that only ``merge`` needs.
        folds: Merge-on-read reducers for the tables to which ``merge`` appends conflicting rows.
    """

    table: Table
    feeds: tuple[str, ...]
    merge: Callable[[Target, Stages], None]
    bookkeeping: tuple[str, ...] = ()
    folds: Mapping[Table, Reducer] = field(default_factory=dict)

    def read(self, target: Target) -> DataFrame:
        """Read the current table, applying its reducer if it has one and dropping internal columns."""
        df = target.read(self.table)
        reducer = self.folds.get(self.table)
        return (reducer(df) if reducer else df).drop(*self.bookkeeping)

    def apply(
        self,
        target: Target,
        batch: Stages,
        progress: Mapping[str, object] | None = None,
    ) -> None:
        """Merge one batch and commit the result together with the caller's ``progress`` metadata."""
        with target.publishing():
            self.merge(target, batch)
            compact(target, self.folds)
            target.progress.update(progress or {})

    def catch_up(
        self,
        target: Target,
        folder: str,
        settings: Settings = DEFAULTS,
        boundaries: Sequence[datetime] = (),
    ) -> DataFrame:
        """Merge the feed files added or modified since the last call, regardless of their row timestamps.

        The files are first recorded in the target, then merged in batches split at the arrival times in
        ``boundaries``. Each batch is committed with its end time, so an interrupted run resumes at the next.
        """
        file_log = Table(f"{self.table.name}_files")
        source_files = list_files(target.spark, folder, self.feeds)
        stages = Stages.read(target.spark, folder, settings)
        if resume_state := target.progress.get(self._note):
            # A file may have been replaced since the interrupted run. Its replacements count as new files below.
            existing_files = [
                file
                for file in resume_state["files"]
                if HadoopPath(target.spark, file[1]).exists()
            ]
            self._merge_files(
                target,
                stages,
                existing_files,
                datetime.fromisoformat(resume_state["since"]),
                boundaries,
            )
        new_files = (
            source_files.exceptAll(target.read(file_log))
            if target.has(file_log)
            else source_files
        )
        files = [[feed, path] for feed, path, _ in new_files.collect()]
        if files or not target.has(self.table):
            with target.publishing():
                target.write(file_log, new_files, replacing=())
                compact(target, self.folds)
                target.progress[self._note] = {
                    "files": files,
                    "since": datetime.min.isoformat(),
                }
            self._merge_files(target, stages, files, datetime.min, boundaries)
        return self.read(target)

    @property
    def _note(self) -> str:
        return f"{self.table.name} catch-up"

    def _merge_files(
        self,
        target: Target,
        stages: Stages,
        files: list,
        since: datetime,
        boundaries: Sequence[datetime],
    ) -> None:
        paths = {
            feed: [path for file_feed, path in files if file_feed == feed]
            for feed in self.feeds
        }
        sources = Sources(lambda feed: read_files(target.spark, feed, paths[feed]))
        span = sources.arrived_between(since, None).arrival_span(self.feeds)
        for until in [
            *sorted(
                boundary
                for boundary in boundaries
                if span and span[0] < boundary <= span[1]
            ),
            None,
        ]:
            incoming = sources.arrived_between(since, until)
            batch = stages.with_sources(**{feed: incoming[feed] for feed in self.feeds})
            self.apply(
                target,
                batch,
                {self._note: until and {"files": files, "since": until.isoformat()}},
            )
            since = until
