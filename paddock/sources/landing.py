"""Landed CSV files: header contracts and record scans.

Each landed file is one row holding its whole text (``body``).  A file is
parsed once, inside its own row, with Spark's higher-order array functions:
lines are split off and each line is split into unquoted CSV fields.  Header
checks read the parsed fields, and records come from exploding the admitted
files' lines, so no step needs a shuffle and work spreads over the files in
every partition.

CSV dialect: comma separators, LF or CRLF line ends (the last one optional),
double-quoted fields that may hold commas, a doubled quote inside a quoted field
standing for one quote.  The first line is the header, even if it is blank;
blank lines after it are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.rules import null_tokens_to_null
from paddock.sources.tables import RACES_COLUMNS, RESULTS_COLUMNS

#: Column contract of each landed dataset, in contract order.
CONTRACTS = {"races": RACES_COLUMNS, "results": RESULTS_COLUMNS}

# One CSV field: a quoted field, or any run of characters up to the next comma.
# The look-behind anchors every field at the start of the line or after a
# separator, so empty fields are found too.  The quoted part is possessive: it
# never backtracks, so a field may be of any length.
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)'
_QUOTED = r'(?s)^"(.*)"\z'


def split_fields(line: Column) -> Column:
    """Split one CSV line into its unquoted fields."""
    raw = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.rlike(_QUOTED),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add computed columns that later filters and projections read instead of computing them again.

    A generator is a boundary that the optimizer neither merges with the projections above
    it nor pushes filters through.
    """
    row = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``_header`` (the header fields), ``_data`` (the fields of every record) and ``_long``.

    ``_long`` says whether some record has more fields than the header.
    """
    parsed = _once(files, _lines=F.split("body", r"\r?\n", -1))
    lines = F.col("_lines")
    header = F.when(F.col("body") != "", split_fields(F.get(lines, 0))).otherwise(F.array().cast("array<string>"))
    data = F.transform(F.filter(F.slice(lines, 2, F.size(lines)), lambda line: line != ""), split_fields)
    parsed = _once(parsed, _header=header, _data=data).drop("_lines")
    return parsed.withColumn("_long", F.exists("_data", lambda fields: F.size(fields) > F.size("_header")))


def header_problem(header: Column, dataset: str) -> Column:
    """The first header check that fails: ``column_count`` or ``column_names``; null if none does."""
    names = F.array(*[F.lit(c) for c in CONTRACTS[dataset]])
    return (F.when(F.size(header) != len(CONTRACTS[dataset]), F.lit("column_count"))
            .when(F.size(F.array_except(names, header)) + F.size(F.array_except(header, names)) > 0,
                  F.lit("column_names")))


def _checked(files: DataFrame, dataset: str) -> DataFrame:
    """Parsed files of ``dataset`` with every contract check as a column."""
    names = F.array(*[F.lit(c) for c in CONTRACTS[dataset]])
    header = F.col("_header")
    reason = F.coalesce(header_problem(header, dataset), F.when(F.col("_long"), F.lit("extra_fields")), F.lit("ok"))
    return parse_files(files.where(F.col("dataset") == dataset)).withColumns({
        "reason": reason,
        "n_columns": F.size(header).cast("int"),
        "missing": F.filter(names, lambda c: ~F.array_contains(header, c)),
        "extra": F.filter(header, lambda h: ~F.array_contains(names, h)),
        "records": F.size("_data").cast("long"),
    }).withColumn("admitted", F.col("reason") == "ok")


def check_contract(files: DataFrame, dataset: str) -> DataFrame:
    """Admit or reject each landed file of ``dataset`` by its header.

    ``reason`` is the first failed check: ``column_count`` when the header does
    not have the contract's number of fields, ``column_names`` when a contract
    name is absent or a header name is outside the contract (names compare
    exactly), ``extra_fields`` when some record is longer than the header, else
    ``ok``.  ``missing`` lists absent contract names in contract order and
    ``extra`` the header names outside the contract in header order.
    """
    return _checked(files, dataset).select(
        "file_id", "path", "admitted", "reason", "n_columns", "missing", "extra", "records")


def _explode_records(parsed: DataFrame, dataset: str) -> DataFrame:
    fields = F.col("_fields")

    def bind(name: str) -> Column:
        place = F.array_position(F.col("_header"), name).cast("int")
        return null_tokens_to_null(F.when(place > 0, F.get(fields, place - 1))).alias(name)

    records = parsed.select("file_id", "_header", F.posexplode("_data").alias("_pos", "_fields"))
    return records.select("file_id", (F.col("_pos") + 1).cast("long").alias("record"),
                          *[bind(c) for c in CONTRACTS[dataset]])


FILE_CHECK_COLUMNS = ("file_id", "path", "dataset", "admitted", "reason", "records")


def check_files(files: DataFrame) -> DataFrame:
    """Every landed file of both datasets, parsed and checked against its contract.

    The result keeps the parsed header and records, so a caller that needs
    both the per-file checks and the records can persist it and parse each
    body once.
    """
    return _checked(files, "races").unionByName(_checked(files, "results"))


def file_checks(checked: DataFrame) -> DataFrame:
    """Per-file rows of :func:`check_files`: admitted, reason and record count."""
    return checked.select(*FILE_CHECK_COLUMNS)


def records_of(checked: DataFrame, dataset: str) -> DataFrame:
    """Records of the admitted files of ``dataset`` in :func:`check_files` output."""
    admitted = checked.where((F.col("dataset") == dataset) & F.col("admitted"))
    return _explode_records(admitted, dataset)


def scan_records(files: DataFrame, dataset: str) -> DataFrame:
    """Raw text records of every readable landed file of ``dataset``, bound by header name.

    A contract name absent from the header gives null; other header names are
    ignored; a short record gets nulls for its missing fields.  Null tokens
    become null.  Files with an empty body, a repeated header name or a record
    longer than the header give no rows.  ``record`` is the 1-based ordinal of
    the record among the file's data records.
    """
    parsed = parse_files(files.where(F.col("dataset") == dataset))
    header = F.col("_header")
    readable = (F.size(header) > 0) & (F.size(F.array_distinct(header)) == F.size(header)) & ~F.col("_long")
    return _explode_records(parsed.where(readable), dataset)


LANDED_SCHEMA = "file_id BIGINT, path STRING, dataset STRING, landed_at TIMESTAMP, body STRING"


def _empty_files(spark, folder: str, pattern: str) -> DataFrame:
    """Zero-byte files below ``folder``, which Spark's file sources leave out: ``path``, ``landed_at``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    named = hadoop.GlobFilter(pattern)
    found = []
    while files.hasNext():
        status = files.next()
        if status.getLen() == 0 and named.accept(status.getPath()):
            found.append((status.getPath().toString(), status.getModificationTime()))
    rows = spark.createDataFrame(found, "path STRING, millis BIGINT")
    return rows.select("path", F.timestamp_millis("millis").alias("landed_at"))


def read_csv_folder(spark, folder: str, dataset: str, pattern: str = "*.csv",
                    missing_ok: bool = False) -> DataFrame:
    """CSV files under ``folder`` as landed-file rows, ready for the checks and scans above.

    Each file becomes one row: ``file_id`` is a 64-bit hash of its path,
    ``path`` its full path, ``landed_at`` its modification time and ``body``
    its text decoded as UTF-8, empty for a zero-byte file.  Files are read in
    parallel; a single file must fit in one row.  A missing ``folder`` raises,
    unless ``missing_ok`` asks for an empty table instead.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if missing_ok and not fs.exists(root):
        return spark.createDataFrame([], LANDED_SCHEMA)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(folder)
             .select("path", F.col("modificationTime").alias("landed_at"), F.decode("content", "UTF-8").alias("body")))
    files = files.unionByName(_empty_files(spark, folder, pattern).withColumn("body", F.lit("")))
    return files.select(F.xxhash64("path").alias("file_id"), "path", F.lit(dataset).alias("dataset"), "landed_at", "body")
