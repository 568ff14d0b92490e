"""Job outputs that can be refreshed, reused and resumed in one folder.

Every attempt writes an output to a new folder, ``<out>/<name>/<id>``, and then
commits it with a numbered pointer in ``<out>/_runs/<name>``. The newest
pointer names the current result, so a run stopped in the middle of a write
leaves the last result in place. A pointer also holds a fingerprint of the job,
its parameters and its input files. An output is reused only where that matches.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from donorlens.session import file_stamps, path_exists, read_text, scratch_path, write_text
from donorlens.sources.csv import write_csv
from donorlens.sources.tables import TABLES, table_path


def current_output(spark: SparkSession, out_dir: str, name: str) -> str | None:
    """Folder of the newest committed output ``name`` of the jobs run into ``out_dir``."""
    pointers = _pointers(spark, out_dir.rstrip("/"), name)
    return pointers[-1]["folder"] if pointers else None


def _pointers(spark: SparkSession, out: str, name: str) -> list[dict]:
    folder = f"{out}/_runs/{name}"
    if not path_exists(spark, folder):
        return []
    numbers = sorted(n for n, _, _ in file_stamps(spark, folder) if n.isdigit())
    return [json.loads(read_text(spark, f"{folder}/{n}")) for n in numbers]


class JobRun:
    """One run of job ``label`` on the tables of ``data_dir``, with its parameters.

    Without ``out_dir`` a fresh folder under the session's checkpoint root is used.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None, label: str, **parameters: object):
        self.spark = spark
        self.out = (out_dir or scratch_path(spark, label)).rstrip("/")
        paths = [table_path(data_dir, t) for t in TABLES]
        inputs = {p: sorted(file_stamps(spark, p)) for p in paths if path_exists(spark, p)}
        text = json.dumps([label, parameters, inputs], sort_keys=True, default=str)
        self.fingerprint = hashlib.sha256(text.encode()).hexdigest()

    def _commit(self, name: str, write) -> str:
        """The folder of output ``name``: an equal run's, or a new one that ``write`` fills."""
        pointers = _pointers(self.spark, self.out, name)
        same = [p for p in pointers if p["fingerprint"] == self.fingerprint]
        if same and same[-1] is pointers[-1]:
            return same[-1]["folder"]
        folder = same[-1]["folder"] if same else f"{self.out}/{name}/{uuid.uuid4().hex}"
        if not same:
            write(folder)
        pointer = json.dumps({"fingerprint": self.fingerprint, "folder": folder})
        write_text(self.spark, f"{self.out}/_runs/{name}/{len(pointers):06d}", pointer)
        return folder

    def finished(self, name: str) -> DataFrame | None:
        """The table ``name`` if the newest run into this folder equals this one and wrote it."""
        pointers = _pointers(self.spark, self.out, name)
        if pointers and pointers[-1]["fingerprint"] == self.fingerprint:
            return self.spark.read.parquet(pointers[-1]["folder"])
        return None

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet unless an equal run already did; returns the written table."""
        return self.spark.read.parquet(self._commit(name, df.write.parquet))

    def save_csv(self, name: str, df: DataFrame, columns: list[str] | None = None) -> str:
        """The same for headered CSV; returns its folder."""
        return self._commit(name, lambda folder: write_csv(df, folder, columns))
