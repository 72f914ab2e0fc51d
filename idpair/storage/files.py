"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_metadata(
    spark: SparkSession, uris: list[str]
) -> list[tuple[str, int, int]]:
    """Return each file's URI, size and modification time, sorted by URI."""
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    metadata = []
    for uri in sorted(uris):
        hadoop_path = path_cls(uri_cls(uri))
        status = hadoop_path.getFileSystem(hadoop_conf).getFileStatus(hadoop_path)
        metadata.append((uri, status.getLen(), status.getModificationTime()))
    return metadata


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths already exists."""
    existing_paths = [str(path) for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"already there: {', '.join(existing_paths)}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def make_folder(
    spark: SparkSession, parent: str, prefix: str, temporary: bool = False
) -> str:
    """Create a uniquely named folder. If ``temporary``, it is deleted on application exit."""
    folder = join_path(parent, f"{prefix}{uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    if temporary:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete it when the context exits."""
    folder = make_folder(spark, parent, prefix, temporary=True)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small UTF-8 text file using ``publish_bytes``."""
    publish_bytes(spark, folder, name, text.encode())


def publish_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Atomically create a small file, so readers never see a partial write."""
    staging_path = join_path(folder, f"_draft-{uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    publish(spark, staging_path, join_path(folder, name))


def publish(spark: SparkSession, staging_path: str, target: str) -> None:
    """Rename a staged file or folder to ``target``, which must not already exist."""
    require_absent(spark, target)
    fs, hadoop_path = _get_fs_and_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not publish {target}")


def make_temp_path(spark: SparkSession, target: str) -> str:
    """Return an unused path in a hidden folder beside ``target``, deleted on application exit."""
    parent, name = _split_path(spark, target)
    return join_path(make_folder(spark, parent, "_draft-", temporary=True), name)


def get_pending_path(spark: SparkSession, target: str, version: str) -> str:
    """Return the hidden sibling path for staging a fully written ``version`` of ``target``."""
    parent, name = _split_path(spark, target)
    return join_path(parent, f"_written-{version}-{name}")


def archive_and_publish(spark: SparkSession, staging_path: str, target: str) -> None:
    """Move any existing ``target`` to a sibling ``_superseded`` folder, then ``publish``."""
    if exists(spark, target):
        parent, name = _split_path(spark, target)
        archive_folder = make_folder(spark, join_path(parent, "_superseded"), "")
        publish(spark, target, join_path(archive_folder, name))
    publish(spark, staging_path, target)


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString(), hadoop_path.getName()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
