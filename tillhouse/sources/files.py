"""Reads CSV files as one row per line, for when no upstream loader has ingested them."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.columns import alias_columns, project
from tillhouse.sinks.folder import Folder
from tillhouse.sinks.scratch import materialize

_EXTENSION_PATTERN = re.compile(r"(\.[a-z0-9]+)?\Z")


def read_lines(spark: SparkSession, input_dir: str, line_sep: str = "\n") -> DataFrame:
    """Read the files in a directory into the schema of ``lookup_lines`` and ``payout_lines``.

    Includes hidden files but skips uploads that are still in progress. Compressed files are
    decompressed, and large files are split into blocks that are read in parallel.

    Only ``line_sep`` ends a line, so a lone carriage return stays in its field. If a file's first
    line ends in CRLF, CRLF is treated as the line ending throughout that file.
    """
    lines = _with_block_metadata(
        spark.read.text(input_dir, lineSep=line_sep), _decode_file_name()
    )
    if hidden_files := _list_hidden_files(spark, input_dir):
        lines = lines.union(_read_hidden_files(spark, hidden_files, line_sep))
    # Ids are consecutive within a block. Materialize them now, as a task retry could change them.
    lines = materialize(lines.withColumn("line_id", F.monotonically_increasing_id()))
    return project(
        lines.join(materialize(_compute_block_offsets(lines)), ["path", "block"]),
        "line_id",
        "file_name",
        line_no=(F.col("line_id") - F.col("id_before_file")).cast("int"),
        line=F.when(F.col("is_crlf"), F.regexp_replace("line", r"\r\z", "")).otherwise(
            lines.line
        ),
    )


def _with_block_metadata(raw_lines: DataFrame, file_name: Column) -> DataFrame:
    metadata_columns = {
        "path": "_metadata.file_path",
        "block": "_metadata.file_block_start",
    }
    return project(raw_lines, **metadata_columns, file_name=file_name, line="value")


def _decode_file_name() -> Column:
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute per-block offsets that convert line ids to line numbers without sorting the lines."""
    aggregates = alias_columns(
        lines=F.count("*"),
        last_id=F.max("line_id"),
        is_crlf=F.min_by(F.col("line").endswith("\r"), "line_id"),
    )
    cumulative_window = Window.partitionBy("path").orderBy("block")
    return project(
        lines.groupBy("path", "block").agg(*aggregates),
        "path",
        "block",
        id_before_file=F.col("last_id") - F.sum("lines").over(cumulative_window),
        is_crlf=F.first("is_crlf").over(cumulative_window),
    )


def _list_hidden_files(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Return a name-to-URI mapping of the files that Spark would skip as hidden or marker files."""
    return {
        name: uri
        for name, uri in Folder(spark, input_dir).files("[._]*").items()
        if (name.startswith(".") or "=" not in name) and not name.endswith("._COPYING_")
    }


def _read_hidden_files(
    spark: SparkSession, files: dict[str, str], line_sep: str
) -> DataFrame:
    """Read hidden files, which Spark skips even when given their explicit paths.

    Each file is mounted under a visible alias with Hadoop ViewFs, for this read only. Nothing is
    copied or renamed. The alias keeps the extension because it determines the compression codec.
    """
    mount_table = uuid4().hex
    aliases = {
        f"{index}{_EXTENSION_PATTERN.search(name)[0]}": name
        for index, name in enumerate(files)
    }
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": files[name]
        for alias, name in aliases.items()
    }
    reader = spark.read.options(**options).option("fs.viewfs.impl.disable.cache", True)
    raw_lines = reader.text(
        [f"viewfs://{mount_table}/{alias}" for alias in aliases], lineSep=line_sep
    )
    name_by_alias = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(files)))
    return _with_block_metadata(raw_lines, name_by_alias[_decode_file_name()])
