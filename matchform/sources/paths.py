"""File-system helpers over the Hadoop FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def _is_data(name: str) -> bool:
    """Names that start with "_" or "." belong to the writers' own bookkeeping, except for partition folders."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


def data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Paths of the data files under ``path``, relative to it; nothing if it is missing."""
    fs, root = _fs_and_path(spark, path)
    folders = [("", root)] if fs.exists(root) else []
    while folders:
        prefix, folder = folders.pop()
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and _is_data(name):
                folders.append((f"{prefix}{name}/", status.getPath()))
            elif _is_data(name):
                yield prefix + name


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether there is a data file at ``path`` or under it; a write that stopped early leaves a folder without any."""
    return next(data_files(spark, path), None) is not None


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file into a folder that need not exist; nothing happens if it was moved before."""
    fs, src = _fs_and_path(spark, source)
    if fs.exists(src):
        fs.mkdirs(_fs_and_path(spark, target)[1].getParent())
        rename(spark, source, target)


def relative_path(spark: SparkSession, uri: str, folder: str) -> str:
    """The path of a file inside ``folder``, from its URI as Spark reports it."""
    jvm = spark.sparkContext._jvm
    fs, root = _fs_and_path(spark, folder)
    path, top = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString(), fs.makeQualified(root).toString() + "/"
    if not path.startswith(top):
        raise ValueError(f"{path} is not in {top}")
    return path.removeprefix(top)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; fails when the store refuses."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; callers pass only folders that they wrote in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside ``path``; none if it is missing or a file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order."""
    fs, hpath = _fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def table_location(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"
