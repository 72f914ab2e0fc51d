"""Distribution of the library to executors so their Python workers can import it."""

import io
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from idpair.storage.files import join_path, make_folder, publish_bytes
from idpair.storage.workspace import get_shared_folder

ARCHIVE = "idpair.zip"


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors, unless ``idpair.zip`` was already added."""
    sc = spark.sparkContext
    if any(path.endswith(f"/{ARCHIVE}") for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules(archive, files("idpair"), "idpair")
    folder = make_folder(
        spark, get_shared_folder(spark), "idpair-code-", temporary=True
    )
    publish_bytes(spark, folder, ARCHIVE, buffer.getvalue())
    sc.addPyFile(join_path(folder, ARCHIVE))


def _add_modules(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
