"""Distribute this package to executors so that tasks can import it without a prior installation."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from carryover.runtime.scratch import get_application_folder

_PACKAGE = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to executors via shared storage, once per application."""
    sc = spark.sparkContext
    with _lock:
        # A package imported from an archive was submitted with --py-files and is already on the executors.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(_PACKAGE.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = get_application_folder(spark)
        archive_name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
        folder.create_bytes(archive_name, buffer.getvalue())
        sc.addPyFile(folder.path_of(archive_name))
        _shipped_app_ids.add(sc.applicationId)
