"""Makes the package importable by Python workers.

Jobs that run pandas functions on executors (grouped fits, label formatting)
call :func:`ship_package` first.  It adds a zip of this package to the
SparkContext with ``addPyFile``, the standard way of distributing Python
dependencies, once per context.  Clusters that install the package on their
executors are unaffected.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors of ``spark``'s context."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    folder = tempfile.mkdtemp(prefix="plantflow-py-")
    path = os.path.join(folder, "plantflow.zip")
    with open(path, "wb") as fh:
        fh.write(_package_zip())
    sc.addPyFile(path)
    _shipped.add(key)
