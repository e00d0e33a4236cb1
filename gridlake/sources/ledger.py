"""Load progress tracking, with a lookup cost independent of the number of past loads."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from gridlake.sources.layouts import parse_numbered_load_id
from gridlake.sources.marks import HighWaterMarks

_FILE_ID = "last_file_id"
_DELIVERY = "last_delivery"


@dataclass(frozen=True)
class LoadLedger:
    """Tracks the highest ``file_id`` and ``delivery``, and the last completed load per series."""

    marks: HighWaterMarks

    @property
    def last_file_id(self) -> int | None:
        return self.marks.read().get(_FILE_ID)

    @property
    def last_delivery(self) -> int:
        return self.marks.read().get(_DELIVERY, 0)

    def note_files(self, last_file_id: int, last_delivery: int) -> None:
        self.marks.raise_to({_FILE_ID: last_file_id, _DELIVERY: last_delivery})

    def next_number(self, series: str) -> int:
        """Return the sequence number of the first incomplete load in ``series``."""
        return self.marks.read().get(series, -1) + 1

    def finish(self, load_id: str) -> None:
        """Mark a numbered load and its predecessors as complete. They must not be rerun."""
        if parsed := parse_numbered_load_id(load_id):
            self.marks.raise_to(dict([parsed]))

    def finished(self, load_ids: Iterable[str]) -> list[str]:
        """Return the loads that no retry will rewrite. Loads outside a series are never retried."""
        last_completed = self.marks.read()

        def is_pending(series: str, sequence_number: int) -> bool:
            return sequence_number > last_completed.get(series, -1)

        return [
            load_id
            for load_id in load_ids
            if not ((parsed := parse_numbered_load_id(load_id)) and is_pending(*parsed))
        ]
