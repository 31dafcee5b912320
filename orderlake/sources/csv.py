"""CSV sources: declared-schema reads, header checks, decode errors and profiles.

Reads never infer a schema.  Fields bind by position to the declared schema, timestamps
are read in UTC, an empty field (quoted or not) is NULL, and a value that does not parse
becomes NULL while its row is kept, so every record stays loadable.  Malformed records
are found from the record text itself, which makes the result independent of the columns
a later step selects (Spark's CSV parser only decodes the columns a query needs).
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from orderlake.sources.schemas import ORDERS

# Splits a CSV record on commas outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_BOM = "\ufeff"
# Well-formed timestamp texts: a date, or a date with a time of day.
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _not_found(path: str, error: Exception) -> FileNotFoundError:
    return FileNotFoundError(f"no input matches {path}: {error}")


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType = ORDERS,
             single_file: bool = False, **options: str) -> DataFrame:
    """Read CSV files (a file, folder or glob) against a declared schema.

    Raises ``FileNotFoundError`` when nothing matches, before any data is read.  With
    ``single_file`` the path must name one file, else ``ValueError`` is raised.
    """
    opts = {"header": "true", "mode": "PERMISSIVE", "timeZone": "UTC", **options}
    try:
        found = spark.read.options(**opts).schema(schema).csv(path)
        files = found.inputFiles()
        if single_file and [unquote(file).rsplit("/", 1)[-1] for file in files] != [str(path).rsplit("/", 1)[-1]]:
            raise ValueError(f"{path} is not a file")
        if not files:
            raise FileNotFoundError(f"no input matches {path}: there are no files")
        return found
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            raise _not_found(str(path), error) from error
        raise


def with_source_file(df: DataFrame, column: str = "_source_file") -> DataFrame:
    """Add the base name of the file each row came from."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(field.rlike(r'^".*"$'), inner).otherwise(field)


def split_fields(record: Column) -> Column:
    """Fields of one CSV record, quotes removed."""
    return F.transform(F.split(record, _FIELD_SPLIT, -1), _unquote)


def source_name(path: str, file: str = "_metadata.file_path") -> Column:
    """The name of the file that a row read by ``path`` (a glob) came from; ``file`` holds its path.

    Spark writes a table as a folder of parts.  Such a folder named like a CSV file counts as
    one file, and its parts bear its name.
    """
    parent, name = (F.element_at(F.split(file, "/"), place) for place in (-2, -1))
    searched = quote(path.rsplit("/", 2)[-2]) if "/" in path else ""
    return F.when(parent.endswith(".csv") & (parent != searched), parent).otherwise(name)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Non-empty files matching ``path`` (a glob): path, file_name and length.  A file in parts
    has a row for each.

    The ``binaryFile`` source is asked for path and length only, so no content is read;
    names starting with '_' or '.' are hidden by Spark's listing."""
    try:
        listing = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        raise _not_found(path, error) from error
    return (listing.where(F.col("length") > 0)
            .select("path", source_name(path).alias("file_name"), "length"))


def first_record(spark: SparkSession, path: str) -> list[str]:
    """The fields of a file's first record as written; none if all its lines are blank.

    Blank lines before it are passed over.  Quoted names may hold commas, doubled quotes and
    line breaks.  Lines are read from the file's start until the record is complete.
    """
    count = 16
    while True:
        lines = [row.value.removeprefix(_BOM) for row in spark.read.text(path).take(count)]
        reader = csv.reader(f"{line}\n" for line in lines)
        record = next(filter(None, reader), [])
        if reader.line_num < count:
            return record
        count *= 8


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Per non-empty file: the fields of its first record, a leading byte-order mark removed.

    Each file takes a small job that reads its start only; eight files are read at a time.
    The parts of one file all begin with its header, so the first is read.
    """
    files = list_files(spark, path).groupBy("file_name").agg(F.min("path").alias("path")).collect()
    with ThreadPoolExecutor(8) as pool:
        headers = pool.map(lambda file: first_record(spark, _literal(file.path)), files)
        rows = [(file.file_name, header) for file, header in zip(files, headers)]
    return spark.createDataFrame(rows, "file_name STRING, header ARRAY<STRING>")


def _literal(path: str) -> str:
    """A path in which no character stands for others."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def check_headers(spark: SparkSession, path: str, expected: list[str]) -> DataFrame:
    """Per file: header, status ('ok', 'reordered' or 'mismatch'), missing declared names
    and unexpected names.  Names compare exactly."""
    exp = F.array(*[F.lit(n) for n in expected])
    h = F.col("header")
    same_set = (F.size(F.array_except(h, exp)) == 0) & (F.size(F.array_except(exp, h)) == 0) \
        & (F.size(h) == F.lit(len(expected)))
    status = F.when(h == exp, "ok").when(same_set, "reordered").otherwise("mismatch")
    return file_headers(spark, path).select(
        "file_name", "header", status.alias("status"),
        F.filter(exp, lambda n: ~F.array_contains(h, n)).alias("missing"),
        F.filter(h, lambda n: ~F.array_contains(exp, n)).alias("unexpected"))


def load_checked(spark: SparkSession, folder: str, expected: list[str] | None = None,
                 schema: StructType = ORDERS, pattern: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Check every file's header and load only the 'ok' files.

    Returns (loaded rows with ``_source_file``, header report).
    """
    expected = expected or schema.fieldNames()
    glob = f"{folder.rstrip('/')}/{pattern}"
    report = check_headers(spark, glob, expected)
    ok = [r.file_name for r in report.where(F.col("status") == "ok").select("file_name").collect()]
    if not ok:
        return spark.createDataFrame([], schema.add("_source_file", "string")), report
    paths = [f"{folder.rstrip('/')}/{name}" for name in ok]
    return read_csv(spark, paths, schema).withColumn("_source_file", source_name(glob)), report


def judged_records(spark: SparkSession, path: str, schema: StructType = ORDERS) -> DataFrame:
    """Every record behind the files' headers: file_name, record and why it is malformed.

    ``reason`` is 'field_count' when a record has another number of fields than declared, else
    'bad_timestamp' when a non-empty timestamp field is neither 'yyyy-MM-dd' nor
    'yyyy-MM-dd HH:mm:ss' text naming a real instant, else NULL.  Only the first line of a
    file is its header; the same text further down is a malformed record.
    """
    # With a separator that no text holds and no quotes, a record is one whole field.
    whole = read_csv(spark, path, StructType([StructField("record", StringType())]), sep="\x01\x02\x03", quote="")
    recs = whole.select(F.col("_metadata.file_name").alias("file_name"), "record").where("record IS NOT NULL")
    fields = split_fields(F.col("record"))
    bad = F.lit(False)
    for i, field in enumerate(schema):
        if isinstance(field.dataType, TimestampType):
            v = F.get(fields, i)
            parsed = F.when(v.rlike(_DATE_TIME), F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss"))) \
                .when(v.rlike(_DATE), F.try_to_timestamp(v, F.lit("yyyy-MM-dd")))
            bad = bad | ((v != F.lit("")) & parsed.isNull())
    reason = F.when(F.size(fields) != F.lit(len(schema)), F.lit("field_count")).when(bad, F.lit("bad_timestamp"))
    return recs.withColumn("reason", reason)


def decode_errors(spark: SparkSession, path: str, schema: StructType = ORDERS) -> DataFrame:
    """The malformed records of :func:`judged_records`."""
    return judged_records(spark, path, schema).where(F.col("reason").isNotNull())


def decoded(records: DataFrame, schema: StructType = ORDERS) -> DataFrame:
    """The typed rows of well-formed records."""
    good = records.where(F.col("reason").isNull())
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    return good.select(F.from_csv("record", F.lit(ddl), {"timeZone": "UTC"}).alias("row")).select("row.*")


def write_csv(df: DataFrame, folder: str, by: str | None = None) -> None:
    """Export ``df`` as CSV with a header: UTC 'yyyy-MM-dd HH:mm:ss' timestamps, empty
    fields for NULL, fields quoted when needed with inner quotes doubled.  With ``by``, each
    value of that column has a folder of its own, and the column is left out."""
    (df.write.partitionBy(*[by] if by else []).mode("overwrite").option("header", "true").option("timeZone", "UTC")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').csv(folder))


def cast_fields(rows: DataFrame, schema: StructType) -> DataFrame:
    """Text columns trimmed and cast to the types of ``schema``, every row kept.

    Text columns that the schema also declares as text stay as written.  Elsewhere empty text
    is NULL, and so is text that is no value of the column's type; ``failed_casts`` names
    those columns in their order.  Timestamps are read as UTC.
    """
    def value(field: StructField) -> Column:
        text = F.trim(field.name)
        if isinstance(field.dataType, TimestampType):
            # a date alone is its midnight
            return F.coalesce(*[F.concat(text, F.lit(zone)).try_cast(field.dataType) for zone in (" UTC", " 00:00:00 UTC")])
        return text.try_cast(field.dataType)

    typed = [field for field in schema if not isinstance(field.dataType, StringType)]
    failed = F.array_compact(F.array(*[
        F.when((F.trim(field.name) != "") & value(field).isNull(), F.lit(field.name)) for field in typed]))
    return rows.select(*[value(field).alias(field.name) if field in typed else F.col(field.name) for field in schema],
                       failed.alias("failed_casts"))
