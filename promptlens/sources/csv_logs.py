"""CSV prompt-log exports: files on storage, or whole files held in a column.

A delivered export is one CSV text: a header line, then one record per
prompt. Quoted fields may hold commas, doubled quotes and line breaks,
and lines end in LF or CRLF. Columns are bound by header name, so files
with reordered or missing columns load correctly.

Files on storage go through Spark's CSV reader. For files held in a column,
one regex splits a file into records and another splits a record into fields. Possessive quantifiers keep
long quoted fields (pasted code) from exhausting the regex stack.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote as url_text

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.schema import LOG_COLUMNS, LOG_TYPES
from promptlens.sources.sinks import CSV_OPTIONS

# Values read as missing, compared exactly (case-sensitive, untrimmed).
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "-NaN", "-nan", "None",
             "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
TRUE_TOKENS = ["True", "TRUE", "true"]
FALSE_TOKENS = ["False", "FALSE", "false"]

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
RECORD_RE = "(" + _FIELD + "(?:," + _FIELD + ")*+)(?:\r?\n|$)"
# Each field with the comma after it, so an empty leading field still
# consumes its separator; a spare empty match at the very end lies past
# the header and is never bound.
FIELD_RE = "(" + _FIELD + ")(?:,|$)"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_RE), 1), unquote)


def na_to_null(c: Column) -> Column:
    return F.when(~c.isin(*NA_TOKENS), c)


def iso_text(c: Column) -> Column:
    """ISO text with the optional 'T' separator turned into a space."""
    return F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")


def timestamp_is_valid(raw: Column) -> Column:
    """NULL (missing) counts as valid; present text must be an ISO timestamp."""
    return raw.isNull() | F.try_to_timestamp(iso_text(raw), F.lit(TIMESTAMP_FORMAT)).isNotNull()


def cast_field(raw: Column, name: str) -> Column:
    t = LOG_TYPES[name].simpleString()
    if t == "double":
        return raw.try_cast("double")
    if t == "boolean":
        return F.when(raw.isin(*TRUE_TOKENS), F.lit(True)).when(raw.isin(*FALSE_TOKENS), F.lit(False))
    if t == "timestamp_ntz":
        return F.when(raw.isNotNull() & timestamp_is_valid(raw),
                      F.to_timestamp_ntz(iso_text(raw), F.lit(TIMESTAMP_FORMAT)))
    return raw


def parse_records(files: DataFrame, text_col: str = "csv_text",
                  keep: list[str] | None = None) -> DataFrame:
    """One row per data record: ``keep`` file columns, ``record_no`` and raw fields by name.

    Blank lines are skipped, as pandas does; a header-only file yields no rows.
    """
    keep = ["file_id"] if keep is None else keep
    recs = files.select(*keep, F.regexp_extract_all(F.col(text_col), F.lit(RECORD_RE), 1)
                        .alias("_recs"))
    recs = recs.select(*keep, F.filter("_recs", lambda r: r != "").alias("_recs"))
    header = split_fields(F.col("_recs")[0])
    recs = recs.select(*keep, header.alias("_header"),
                       F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_data"))
    recs = recs.select(*keep, *[F.array_position("_header", c).cast("int").alias(f"_p_{c}")
                                for c in LOG_COLUMNS],
                       F.posexplode("_data").alias("_pos", "_rec"))
    recs = recs.withColumn("_fields", split_fields(F.col("_rec")))
    raw = {c: F.when(F.col(f"_p_{c}") > 0, na_to_null(F.try_element_at("_fields", F.col(f"_p_{c}"))))
           for c in LOG_COLUMNS}
    return recs.select(*keep, (F.col("_pos") + 1).cast("int").alias("record_no"),
                       *[v.alias(c) for c, v in raw.items()])


def type_records(raw: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed records with a valid or missing timestamp, quarantined records).

    Quarantined rows keep the file id, the record number and the raw
    timestamp text.
    """
    keep = ["file_id"] if keep is None else keep
    ok = timestamp_is_valid(F.col("timestamp"))
    good = raw.where(ok).select(*keep, "record_no",
                                *[cast_field(F.col(c), c).alias(c) for c in LOG_COLUMNS])
    bad = raw.where(~ok).select(*keep, "record_no", F.col("timestamp").alias("raw_timestamp"))
    return good, bad


def parse_log_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered files -> (typed prompt records, quarantined records)."""
    return type_records(parse_records(files))


def first_deliveries(files: DataFrame) -> DataFrame:
    """Keep each file name's first delivery (earliest delivered_at, then smallest file_id).

    Only names and ids are compared; the files' texts are joined to the result.
    """
    this = F.struct("delivered_at", "file_id")
    first = files.groupBy(F.col("file_name").alias("_name")).agg(F.min(this).alias("_first"))
    return (files.join(first, F.col("file_name").eqNullSafe(F.col("_name")) & this.eqNullSafe(F.col("_first")),
                       "left_semi").dropDuplicates(["file_name"]))


def strict_timestamp(raw: Column) -> Column:
    """ISO text as a timestamp; other text fails the job."""
    return (F.when(timestamp_is_valid(raw), F.to_timestamp_ntz(iso_text(raw), F.lit(TIMESTAMP_FORMAT)))
            .otherwise(F.raise_error(F.concat(F.lit("invalid timestamp: "), raw)).cast("timestamp_ntz")))


def read_logs(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Typed prompt records of the CSV export files in a folder, one row for each.

    Columns bind by the header line of each file, whatever their order; missing
    ones are null. A path that does not exist is an error, and so is a timestamp that
    is neither missing nor valid. ``multi_line=False`` is for exports whose fields hold no
    line breaks: a large file is then split among tasks.

    Files are grouped by header, and each group is read under its own names.
    Their names reach the driver, which lists them anyway, only if headers differ.
    """
    headers = (spark.read.text(path).where("_metadata.file_block_start = 0")
               .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
               .groupBy("file").agg(F.min_by("value", "line").alias("header")))
    kinds = [r.header for r in headers.select("header").distinct().collect()]
    places = {kinds[0]: path} if len(kinds) == 1 else {
        r.header: [url_text(f) for f in r.files] for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}
    out = spark.createDataFrame([], ", ".join(f"{c} string" for c in LOG_COLUMNS))
    for header, files in places.items():
        names = next(csv.reader([header]))
        fields = [c if c in LOG_COLUMNS and c not in names[:i] else f"_unused_{i}" for i, c in enumerate(names)]
        rows = (spark.read.schema(", ".join(f"`{c}` string" for c in fields))
                .options(**CSV_OPTIONS, multiLine=multi_line).csv(files))
        out = out.unionByName(rows.select(*[na_to_null(F.col(c)).alias(c) for c in LOG_COLUMNS if c in fields]),
                              allowMissingColumns=True)
    return out.select(*[(strict_timestamp(F.col(c)) if c == "timestamp" else cast_field(F.col(c), c)).alias(c) for c in LOG_COLUMNS])
