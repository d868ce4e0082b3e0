"""Distribute this library to executors for tasks that run its Python code."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import stayline
from stayline.sources import files
from stayline.sources.scratch import get_checkpoint_directory

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as a zip file."""
    package = Path(stayline.__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        temp_dir = files.create_temp_directory(spark, get_checkpoint_directory(spark))
        path = files.join(temp_dir, f"stayline-{uuid.uuid4().hex}.zip")
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)
