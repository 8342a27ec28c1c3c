"""Claims on work folders, so that two applications never write into the same one."""

from __future__ import annotations

import threading
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from meridian.session import file_names, modified_at, write_bytes

#: Seconds after which a claim that is not renewed has expired, and between renewals.
EXPIRY = 120.0
RENEWAL = 20.0


class LostClaim(RuntimeError):
    """Another application has taken over the folder."""


class Claim:
    """The right to write into a folder, renewed in the background until it is released.

    Claims are numbered files that are created only if they don't exist, which file systems
    such as HDFS do atomically: of several applications, one gets the next number. An
    application that dies stops renewing its claim, and after ``expiry`` seconds another one can go
    on with its work. Clocks may differ by less than that.
    """

    def __init__(self, spark: SparkSession, folder: str, number: int):
        self.spark, self.folder, self.number = spark, folder, number
        self._released = threading.Event()
        threading.Thread(target=self._renew, daemon=True).start()

    @classmethod
    def take(cls, spark: SparkSession, folder: str, expiry: float = EXPIRY) -> Claim | None:
        """Claim a folder, or return None while someone else holds it."""
        folder = f"{folder}/claims"
        names = file_names(spark, folder)
        last = max((int(name) for name in names if name.isdigit()), default=0)
        if last and f"{last}.released" not in names and time.time() - modified_at(spark, f"{folder}/{last}") < expiry:
            return None
        try:
            write_bytes(spark, f"{folder}/{last + 1}", b"")
        except Py4JJavaError as error:
            if "AlreadyExists" in str(error.java_exception) or "already exists" in str(error.java_exception):
                return None
            raise
        return cls(spark, folder, last + 1)

    def _renew(self) -> None:
        while not self._released.wait(RENEWAL):
            write_bytes(self.spark, f"{self.folder}/{self.number}", b"", overwrite=True)

    def check(self) -> None:
        """Raise :class:`LostClaim` if the claim expired and someone else took the folder."""
        if str(self.number + 1) in file_names(self.spark, self.folder):
            raise LostClaim(f"{self.folder} was claimed by another application")

    def release(self) -> None:
        """Let others claim the folder at once."""
        self._released.set()
        write_bytes(self.spark, f"{self.folder}/{self.number}.released", b"", overwrite=True)
