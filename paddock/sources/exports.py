"""CSV exports of any size, read from their path.

A landed file is parsed inside one row; an export can hold the whole history, so Spark's CSV
reader takes it in splits.  The dialect is the same: comma separators, LF or CRLF line ends,
and double-quoted fields in which a doubled quote stands for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.rules import null_tokens_to_null
from paddock.sources.landing import CONTRACTS, split_fields


def _has_fields_over_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may hold a line end: then some line has an odd number of quotes."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_export(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """The records of a ``races`` or ``results`` export as raw text columns, bound by header name.

    ``path`` is a file, or a folder of files with the same header.  Null tokens become null, short
    records get nulls, all other text stays exact.  A header other than the contract's names, in any
    order, raises ``ValueError``; a record with more fields than the header fails the job that reads it.

    An export without line ends inside quoted fields is read in parallel splits.  With such fields, a
    line end no longer tells where a record starts, so each file is read by one task, as a stream;
    deliver such an export as several files.
    """
    dialect = {"quote": '"', "escape": '"', "multiLine": _has_fields_over_lines(spark, path)}
    first = spark.read.options(**dialect).csv(path).first()
    header = [name or "" for name in first or ()]
    if sorted(header) != sorted(CONTRACTS[dataset]):
        raise ValueError(f"{path} has the columns {header}, not {list(CONTRACTS[dataset])}")
    # All columns are parsed, whichever are asked for: a pruned record doesn't show its length.
    rows = (spark.read.schema(", ".join(f"`{name}` STRING" for name in [*header, "_odd_record"]))
            .options(header=True, enforceSchema=False, columnPruning=False,
                     columnNameOfCorruptRecord="_odd_record", **dialect).csv(path))
    too_long = F.size(split_fields(F.col("_odd_record"))) > len(header)
    stop = F.raise_error(F.concat(F.lit("record with more fields than the header: "), F.col("_odd_record")))
    return (rows.where(F.when(too_long, stop.cast("boolean")).otherwise(F.lit(True)))
            .select(*[null_tokens_to_null(name).alias(name) for name in CONTRACTS[dataset]]))


def load_export(spark: SparkSession, path: str, dataset: str, table_dir: str) -> DataFrame:
    """Load an export into a new raw table at ``table_dir``; returns the table.

    An export that :func:`read_export` refuses loads nothing.
    """
    read_export(spark, path, dataset).write.parquet(table_dir)
    return spark.read.parquet(table_dir)
