"""Output folders on any Hadoop file system: which writes committed, which
folders a job may replace, and removal of a job's own superseded outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` whose write
    committed (they hold Spark's ``_SUCCESS`` marker)."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(child.getName())
    return sorted(names)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Allow an overwrite of ``path`` only when it is absent, empty, or an
    earlier Spark output (it holds a ``_SUCCESS`` marker). Anything else is
    left alone and the write is refused."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return
    status = fs.getFileStatus(p)
    if status.isDirectory() and (fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
                                 or len(fs.listStatus(p)) == 0):
        return
    raise FileExistsError(f"{path} exists and is not an earlier output of this library; not replacing it")


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Remove a committed output folder. Callers pass only folders that they
    wrote themselves earlier in the same run."""
    jvm, p, fs = _fs(spark, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
        fs.delete(p, True)


def publish_together(spark: SparkSession, staged: dict[str, str], replaced: str) -> None:
    """Move staged folders to their places, all or none: ``staged`` maps each folder to
    its place. Earlier outputs are moved below ``replaced``, and everything is moved back
    when a move fails or a place holds something else than an earlier output."""
    done = []

    def move(source: str, target: str) -> None:
        jvm, start, fs = _fs(spark, source)
        end = jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(end.getParent())
        if not fs.rename(start, end):
            raise OSError(f"cannot move {source} to {target}")

    try:
        for source, place in staged.items():
            check_replaceable(spark, place)
            _, path, fs = _fs(spark, place)
            if fs.exists(path):
                earlier = f"{replaced}/{path.getName()}"
                move(place, earlier)
                done.append((place, earlier))
            move(source, place)
            done.append((source, place))
    except Exception:
        for source, target in reversed(done):
            move(target, source)
        raise
