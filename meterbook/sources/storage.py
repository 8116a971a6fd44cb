"""Where jobs keep their folders: month folders, tables and job state.

A ``Storage`` is a root path on shared storage (the warehouse directory of
the session by default).  Every path a job writes is derived from it, so a
job given a fresh root starts from empty storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Storage:
    root: str

    def month_dir(self, service: str, year: int, month: int) -> str:
        """Organised folder of one service's load month: ``pq/SERVICE/YYYY/MM``."""
        return f"{self.root}/pq/{service}/{int(year):04d}/{int(month):02d}"

    def history_dir(self, service: str) -> str:
        """Parent of every organised month folder of a service."""
        return f"{self.root}/pq/{service}"

    def table_dir(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def state_dir(self, name: str) -> str:
        """Durable job state: ledgers, marks and stream checkpoints."""
        return f"{self.root}/state/{name}"

    def output_dir(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, base: str | None = None) -> Storage:
        """A new, empty root for one run of ``job``.

        ``base`` defaults to ``meterbook`` under the session's warehouse
        directory, which on a cluster is shared storage.
        """
        if base is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            base = f"{warehouse.rstrip('/')}/meterbook"
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(f"{base.rstrip('/')}/{job}-{stamp}-{uuid.uuid4().hex[:8]}")

