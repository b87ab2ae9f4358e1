"""Checkpointing of training state, so that an interrupted job can resume."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np

from foldwise.dataset import config_digest
from foldwise.session import small_frame
from foldwise.sources.store import Outputs, StoredTable

_CHECKPOINT_SCHEMA = "fit_no int, name string, shape array<int>, entries array<double>"


class Resumable(Protocol):
    """A fit whose state is fully captured by the scalar and array attributes listed in ``SAVED``."""

    SAVED: ClassVar[tuple[str, ...]]


@dataclass(frozen=True)
class CheckpointConfig:
    """Checkpoint location and interval. Checkpointing is disabled when ``outputs`` is None."""

    outputs: Outputs | None = None
    save_every_seconds: float = 30.0

    def resume(self, fits: Sequence[Resumable], run_key: object) -> CheckpointWriter:
        """Restore the fits from the checkpoint for ``run_key``, if one exists, and return a checkpoint writer.

        The key covers both the input data and the settings, so state never leaks into a different run.
        """
        table = self.outputs and self.outputs.table(config_digest(run_key))
        if table and table.exists():
            saved_state = table.read(_CHECKPOINT_SCHEMA).toArrow()
            for fit_no, name, shape, entries in zip(*saved_state.columns):
                fit, field = fits[fit_no.as_py()], name.as_py()
                value = (
                    entries.values.to_numpy()
                    .reshape(shape.as_py())
                    .astype(np.asarray(getattr(fit, field)).dtype)
                )
                setattr(fit, field, value if value.ndim else value.item())
        return CheckpointWriter(table, fits, self.save_every_seconds)


class CheckpointWriter:
    """Checkpoints the state of the given fits between training passes."""

    def __init__(
        self, table: StoredTable | None, fits: Sequence[Resumable], interval: float
    ):
        self._table = table
        self._fits = fits
        self._interval = interval
        self._saved_at = time.monotonic()

    def after_pass(self, is_last: bool) -> None:
        if self._table is None or not (
            is_last or time.monotonic() - self._saved_at >= self._interval
        ):
            return
        rows = []
        for fit_no, fit in enumerate(self._fits):
            for field in fit.SAVED:
                value = np.asarray(getattr(fit, field), np.float64)
                rows.append((fit_no, field, value.shape, value.ravel()))
        self._table.replace(
            small_frame(self._table.spark, rows, _CHECKPOINT_SCHEMA).coalesce(1)
        )
        self._saved_at = time.monotonic()


NO_CHECKPOINT = CheckpointConfig()
