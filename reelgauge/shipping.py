"""Distribute this package to the executors for jobs that run Python code in their tasks."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from reelgauge.storage.folders import qualify_path, make_unique_path, write_bytes

_PACKAGE_DIR = Path(__file__).parent


@cache
def ship_library(context: SparkContext) -> None:
    """Zip this package and make it importable on executors, unless it was loaded from an archive."""
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(module_path.relative_to(_PACKAGE_DIR.parent)),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    path = qualify_path(spark, f"{make_unique_path(spark, 'library')}.zip")
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
