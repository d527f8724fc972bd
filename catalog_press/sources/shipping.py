"""Ship this package to the executors for jobs that run its code in Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from catalog_press.sources.workspace import create_work_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it was submitted as an archive that the executors already have.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as zip_file:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                zip_file.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = create_work_folder(spark, "code")
        zip_name = f"{_PACKAGE_DIR.name}_modules.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{zip_name}")
        _shipped_app_ids.add(sc.applicationId)
