"""Read and write directories of Excel workbooks on the executors.

Workbooks are not splittable, but a sheet holds at most about a million rows, so large datasets span many
files that Spark distributes across tasks. Rows are streamed rather than loading a whole sheet into memory.
"""

import posixpath
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from io import BytesIO
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when
from pyspark.sql.types import NumericType

from martwright.operators.frames import create_literal_df
from martwright.operators.layout import is_shuffle_free
from martwright.operators.numbering import split_groups
from martwright.scratch import materialize
from martwright.session import get_shuffle_partitions
from martwright.sources import files, xlsx

MAX_DATA_ROWS = xlsx.MAX_SHEET_ROWS - 1
_ROWS_PER_BATCH = 10_000

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbooks(
    spark: SparkSession, folder: str, sheet: str, columns: Sequence[str]
) -> DataFrame:
    """Read the named sheet from every workbook in ``folder`` and its subdirectories.

    The header row is skipped, and cells map by position to ``columns`` as strings; blank cells are
    null. The ``workbook`` column holds the file name and ``workbook_path`` the full path.

    All ``.xlsx`` files are read (case-insensitive), except Excel's ``~$`` lock files. Spark's file listing
    would skip some of them as hidden, so paths are listed on the driver and each task opens its assigned files.
    """
    uri = files.to_qualified_uri(spark, folder)
    file_system, root = _get_file_system(uri)
    file_infos = sorted(
        file_system.get_file_info(FileSelector(root, recursive=True)),
        key=lambda file: file.size or 0,
    )
    paths = [
        file.path
        for file in file_infos
        if file.is_file and re.fullmatch(r"(?is)(?!~\$).*\.xlsx", file.base_name)
    ]
    # Assign files round-robin in size order to balance the load across tasks.
    paths_df = create_literal_df(spark, enumerate(paths), "number int, path string")
    partitioned_df = paths_df.repartitionById(
        max(1, min(len(paths), get_shuffle_partitions(spark))), "number"
    )
    column_names = ["workbook", "workbook_path", *columns]
    read_partition = partial(_read_files, uri=uri, sheet=sheet, names=column_names)
    return partitioned_df.mapInArrow(
        read_partition, ", ".join(f"`{name}` string" for name in column_names)
    )


def write_workbooks(
    df: DataFrame,
    folder: str,
    headers: Mapping[str, str],
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Write each row to the file named in its ``workbook`` column and the sheet named in its ``sheet`` column.

    ``headers`` maps the columns to export to their header labels. A workbook with more than ``max_rows``
    rows rolls over to files of the same name in the subdirectories ``volume-2``, ``volume-3`` and so on. File
    names that are not portable across file systems are replaced by their SHA-256 hash. Fails if ``folder`` exists.

    Returns one row per written file, with the requested ``workbook`` name, its ``file_name`` and ``volume``.
    """
    spark = df.sparkSession
    files.create_folder(spark, folder)
    export_columns = [
        (
            col(name)
            if isinstance(df.schema[name].dataType, NumericType)
            else col(name).cast("string")
        )
        for name in headers
    ]
    selected_df = df.select("workbook", "sheet", *export_columns)
    export_df = (
        selected_df
        if is_shuffle_free(selected_df)
        else materialize(selected_df, "cells")
    )
    # Set the partition count explicitly: AQE would coalesce by byte size, which underestimates the cost of this write.
    written_files_df = (
        split_groups(export_df, ["workbook"], max_rows, "_chunk")
        .repartition(get_shuffle_partitions(spark), "workbook", "_chunk")
        .sortWithinPartitions("workbook", "_chunk", "sheet")
        .select(
            "workbook",
            _safe_file_name(col("workbook")),
            (col("_chunk") + 1).alias("volume"),
            "sheet",
            *headers,
        )
        .mapInArrow(
            partial(
                _write_files,
                uri=files.to_qualified_uri(spark, folder),
                headings=list(headers.values()),
            ),
            "workbook string, file_name string, volume bigint",
        )
    )
    return materialize(written_files_df, "workbook-list")


def _safe_file_name(requested_name: Column) -> Column:
    is_safe = requested_name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,120}\.xlsx\z")
    return (
        when(is_safe, requested_name)
        .otherwise(concat(sha2(requested_name, 256), lit(".xlsx")))
        .alias("file_name")
    )


def _get_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str, sheet: str, names: list[str]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = _get_file_system(uri)
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with file_system.open_input_file(path) as file:
            content = file.read()
        rows = islice(xlsx.read_sheet(BytesIO(content), sheet, len(names) - 2), 1, None)
        try:
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                metadata_columns = [
                    pa.repeat(value, len(chunk))
                    for value in (posixpath.basename(path), path)
                ]
                yield pa.record_batch(
                    metadata_columns
                    + [pa.array(cells, pa.string()) for cells in zip(*chunk)],
                    names=names,
                )
        except (BadZipFile, ParseError, LookupError, ValueError) as error:
            raise ValueError(f"Cannot read the workbook {path}: {error}") from error


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, headings: list[str]
) -> Iterator[pa.RecordBatch]:
    """Write each workbook to a hidden temporary file and then rename it, so task retries are idempotent."""
    file_system, root = _get_file_system(uri)
    header = pa.record_batch([[heading] for heading in headings], names=headings)
    for (workbook, file_name, volume), file_slices in groupby(
        _split_batches_by_sheet(batches), itemgetter(0, 1, 2)
    ):
        folder = root if volume == 1 else f"{root}/volume-{volume}"
        temp_path = f"{folder}/.{uuid4().hex}.pending"
        sheets = (
            (name, chain([header], map(itemgetter(4), sheet_slices)))
            for name, sheet_slices in groupby(file_slices, itemgetter(3))
        )
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path) as stream:
            xlsx.write_workbook(stream, sheets)
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch(
            {"workbook": [workbook], "file_name": [file_name], "volume": [volume]}
        )


def _split_batches_by_sheet(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Split sorted batches at sheet boundaries, yielding ``(workbook, file_name, volume, sheet, cells)`` tuples."""
    group_keys = ["workbook", "file_name", "volume", "sheet"]
    for batch in batches:
        indexed_keys = pa.table(batch.select(group_keys)).append_column(
            "row", pa.array(range(len(batch)))
        )
        row_ranges = indexed_keys.group_by(group_keys, use_threads=False).aggregate(
            [("row", "min"), ("row", "count")]
        )
        cells = batch.drop_columns(group_keys)
        for row_range in row_ranges.sort_by("row_min").to_pylist():
            yield *(row_range[key] for key in group_keys), cells.slice(
                row_range["row_min"], row_range["row_count"]
            )
