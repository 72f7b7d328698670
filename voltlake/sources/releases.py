"""Blue-green publishing: write to an inactive directory, then atomically switch readers to it."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from voltlake.functions.times import MINUTE
from voltlake.sources.storage import Location, ManagedLocation

LEASE_SECONDS = 5 * MINUTE


class RunInProgress(RuntimeError):
    """Raised when another run holds a lease on the same location."""


@contextmanager
def exclusive_run(
    spark: SparkSession, root: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold an exclusive lease on ``root`` until exit, or raise :class:`RunInProgress`.

    Each run writes its own lease file before checking for others. This does not require atomic
    file creation, so it also works on object stores. A heartbeat thread renews the lease; if the
    run is killed, its lease expires after ``lease_seconds``.
    """
    lease_dir = Location(spark, root) / "_leases"
    lease = ManagedLocation(spark, lease_dir.uri, "run")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            lease.touch()

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    lease.touch()
    heartbeat_thread.start()
    try:
        mtimes = lease_dir.children()
        now = mtimes.pop(lease.name)
        if holders := [
            name for name, mtime in mtimes.items() if now - mtime < lease_seconds
        ]:
            raise RunInProgress(f"{root} is held by {', '.join(holders)}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.remove()


@dataclass(frozen=True)
class BlueGreenReleases:
    """Two alternating release directories under ``root`` and a pointer file to the active one."""

    spark: SparkSession
    root: str

    def current(self) -> str:
        """Return the path of the active release."""
        active_name = self._live_name()
        if active_name is None:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return f"{self.root}/{active_name}"

    @contextmanager
    def next(self) -> Iterator[str]:
        """Yield the inactive directory to overwrite, and activate it if the block succeeds."""
        inactive_name = "green" if self._live_name() == "blue" else "blue"
        yield f"{self.root}/{inactive_name}"
        self._pointer().write_json({"folder": inactive_name})

    def resolve(self) -> str:
        """Return the path of the active release, or ``root`` itself if it has no releases."""
        return self.root if self._live_name() is None else self.current()

    def _live_name(self) -> str | None:
        return (self._pointer().read_json() or {}).get("folder")

    def _pointer(self) -> Location:
        return Location(self.spark, f"{self.root}/_current.json")
