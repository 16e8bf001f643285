"""A lock that admits one writing run per warehouse, kept in small numbered files."""

from __future__ import annotations

import json
import threading
import time


class RunLockedError(RuntimeError):
    """Another run holds the warehouse's run lock."""


class RunLock:
    """A lease on the right to write, renewed while the run lasts.

    The file with the highest number in ``_leases`` tells who holds the lock and until
    when.  Taking, renewing and releasing it all create the next number, which only one
    of several runs can do.  So two runs that find the same expired lease can't both
    enter, and a run that was overtaken notices at its next renewal.  The lease of a
    crashed run expires after ``ttl_seconds``; a living one renews three times as often.

    The lock may be entered again by the code that it protects.
    """

    def __init__(self, wh, owner: str, ttl_seconds: float):
        self.wh, self.owner, self.ttl = wh, owner, ttl_seconds
        self.folder = f"{wh.root}/_leases"
        self.number, self.depth, self.lost = 0, 0, False
        self._done = threading.Event()
        self._beat: threading.Thread | None = None

    def _highest(self) -> int:
        return max((int(n[:-5]) for n in self.wh.fs.list_names(self.folder) if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"

    def _expires(self, number: int) -> float:
        """When a lease ends; one that is still being written counts as new."""
        try:
            return json.loads(self.wh.fs.read_text(self._path(number)))["expires"]
        except Exception:
            try:
                return self.wh.fs.modified(self._path(number)) + self.ttl
            except Exception:  # replaced by a higher number just now
                return time.time() + self.ttl

    def _step(self, number: int, expires: float) -> bool:
        """Try to create the next lease; the one before it is removed if it was ours."""
        lease = json.dumps({"owner": self.owner, "expires": expires})
        if not self.wh.fs.create_new(self._path(number), lease):
            return False
        if self._highest() != number:  # others were further than the lease that was found expired
            self.wh.fs.delete(self._path(number))
            return False
        if self.number:
            self.wh.fs.delete(self._path(self.number))
        self.number = number
        return True

    def renew(self) -> None:
        """Extend the lease; an error if another run has taken it."""
        if self.lost or not self._step(self.number + 1, time.time() + self.ttl):
            self.lost = True
        self.check()

    def check(self) -> None:
        """Raise if another run has taken the lock."""
        if self.lost or self._highest() > self.number:
            self.lost = True
            raise RunLockedError(f"warehouse {self.wh.root} was taken over by another run")

    def _keep(self) -> None:
        while not self._done.wait(self.ttl / 3):
            try:
                self.renew()
            except RunLockedError:
                return
            except Exception:  # the store may answer next time, before the lease ends
                continue

    def __enter__(self) -> RunLock:
        if self.depth == 0:
            found = self._highest()
            if found and self._expires(found) > time.time():
                raise RunLockedError(f"warehouse {self.wh.root} is locked by another run")
            if not self._step(found + 1, time.time() + self.ttl):
                raise RunLockedError(f"warehouse {self.wh.root} was locked by another run just now")
            self.wh.held = self
            self._beat = threading.Thread(target=self._keep, daemon=True)
            self._beat.start()
        self.depth += 1
        return self

    def __exit__(self, *exc) -> bool:
        self.depth -= 1
        if self.depth == 0:
            self._done.set()
            self._beat.join()
            self.wh.held = None
            if not self.lost:
                self._step(self.number + 1, 0)
        return False
