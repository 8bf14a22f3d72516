"""Shared storage locations and small file operations through Hadoop's FileSystem API.

Jobs write intermediate and output tables below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never below a machine-local temporary folder. In local mode,
when no folder is configured, one is made under the system temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vecmatch-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop FileSystem API (temporary file, then rename)."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        fs.delete(target, True)
    if not fs.rename(tmp, target):
        raise OSError(f"could not move {tmp} to {path}")


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet; of two writers, one gets ``FileExistsError``.

    The file appears whole, by a rename that never replaces another file.
    """
    from py4j.protocol import Py4JJavaError

    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/_drafts/{name}-{uuid.uuid4().hex[:12]}"
    write_small_text(spark, draft, text)
    fs, source = _fs(spark, draft)
    source, target = (fs.makeQualified(hadoop.Path(p)) for p in (draft, path))
    never_replace = sc._gateway.new_array(hadoop.Options.Rename, 1)
    never_replace[0] = hadoop.Options.Rename.NONE
    try:
        hadoop.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration()).rename(source, target, never_replace)
    except Py4JJavaError as e:
        fs.delete(source, False)
        if "FileAlreadyExists" in e.java_exception.getClass().getName():
            raise FileExistsError(path) from None
        raise


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_small_text`, or ``None`` if absent."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    if not fs.exists(target) or fs.getFileStatus(target).isDirectory():
        return None
    stream = fs.open(target)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
