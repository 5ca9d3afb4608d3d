"""Make this package importable by Python workers on machines where it is not installed."""

import io
import posixpath
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillwater.scratch import create_scratch_dir
from tillwater.sources import files

_PACKAGE_DIR = Path(__file__).parent

_ship_lock = threading.Lock()
_shipped_applications = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_applications:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(
            archive, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as zip_file:
            for source in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
        archive_path = posixpath.join(
            create_scratch_dir(spark), f"{_PACKAGE_DIR.name}-source.zip"
        )
        files.create_bytes(spark, archive_path, archive.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_applications.add(spark.sparkContext)
