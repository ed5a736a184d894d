"""Staging contributed result CSV files.

Result files sit in a tree ``.../<engine_version>/<submitter>/<name>.csv``.
Their headers differ from file to file (case, order, extra columns), so columns
are bound by header name, file by file.  A file is one row of a DataFrame with
its ``path`` and whole ``content``; the CSV grammar is applied with JVM regular
expressions, so parsing runs inside Spark tasks with no Python per record and
no shuffle: each file is parsed where it is read.  A quoted field may hold
commas, doubled quotes and line breaks, which is why a file cannot be split
into line ranges and the file is the unit of parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart.operators.layout import spread

# CSV header names of a result file and the staging column each one fills.
RESULT_COLUMNS = {
    "engine": "engine",
    "categories": "components",
    "tags": "tags",
    "theorem": "theorem",
    "theorem_description": "theorem_description",
    "proof_name": "proof",
    "proof_value": "proof_value",
    "proof_unit": "proof_unit",
}

# Units a well-formed record may carry.
KNOWN_UNITS = ["Rows", "Magnitude", "Plan", "version"]

STAGED_ORDER = [
    "engine",
    "engine_version",
    "submitter",
    "file_source",
    "components",
    "tags",
    "theorem",
    "theorem_description",
    "proof",
    "proof_value",
    "proof_unit",
]

# One record: unquoted text and quoted fields (which may span lines) up to an
# unquoted line break.  Written in the unrolled form so that the JVM regex
# engine loops instead of recursing on long quoted plan texts; the possessive
# quantifiers keep no places to return to, however many quotes a field holds.
_RECORD = r'([^"\n]*+(?:"[^"]*+(?:""[^"]*+)*+"[^"\n]*+)*+)(?:\n|$)'
# One field, quoted or not, with the comma before it; the first field gets a comma too.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _unquote(field: Column) -> Column:
    """CSV field value: quotes removed, doubled quotes read as one, empty as NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), _unquote)


def is_result_path(path: Column) -> Column:
    """Result files end in ``.csv`` exactly (``.CSV`` and ``.md`` files are not results)."""
    return path.endswith(".csv")


def parse_records(files: DataFrame) -> DataFrame:
    """Split each ``.csv`` file into numbered records of fields.

    Output: ``path, modified_at?, header array<string>, record_no int, fields
    array<string>``, one row per record after the header (numbered from 1; a
    quoted multi-line record counts once).  Header names are lower-cased.  A
    leading byte-order mark and the CR of CRLF line ends are not data.
    """
    extra = [c for c in ("modified_at",) if c in files.columns]
    text = F.regexp_replace(
        F.regexp_replace(F.col("content"), "^﻿", ""), "\r\n", "\n"
    )
    # The regex also matches an empty tail at end of input; blank lines are not records.
    records = F.filter(
        F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: r != ""
    )
    split = spread(files.filter(is_result_path(F.col("path"))), "path").select(
        "path", *extra, records.alias("records")
    )
    with_header = split.select(
        "path",
        *extra,
        F.transform(_fields(F.col("records")[0]), lambda h: F.lower(F.coalesce(h, F.lit("")))).alias(
            "header"
        ),
        F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))).alias("body"),
    )
    return with_header.select(
        "path",
        *extra,
        "header",
        F.posexplode("body").alias("position", "record"),
    ).select(
        "path",
        *extra,
        "header",
        (F.col("position") + 1).cast("int").alias("record_no"),
        _fields(F.col("record")).alias("fields"),
    )


def _bind(header: Column, fields: Column, name: str) -> Column:
    # NULL where the header lacks the column or a short record the field: Spark may evaluate
    # this before short records are filtered out.
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)


def _provenance(path: Column) -> list[Column]:
    segments = F.split(path, "/", -1)
    return [
        F.try_element_at(segments, F.lit(-3)).alias("engine_version"),
        F.try_element_at(segments, F.lit(-2)).alias("submitter"),
        path.alias("file_source"),
    ]


def ingest_provenance(files: DataFrame) -> DataFrame:
    """Engine version, submitter and source of each result file, from its path.

    The version is the folder two above the file and the submitter the folder
    holding it, exactly as written.  The engine name never comes from the path.
    """
    return files.filter(is_result_path(F.col("path"))).select(
        F.col("path").alias("file_source"), *_provenance(F.col("path"))[:2]
    )


def ingest_results(files: DataFrame, keep_file_time: bool = False) -> DataFrame:
    """Stage every record of the result files, columns bound by header name.

    Records whose field count differs from the header's are quarantined (left
    out; ``validate_result_files`` lists them).  No de-duplication and no case
    change happen here.  With ``keep_file_time`` the file's ``modified_at`` is
    kept as ``submitted_at``.
    """
    return stage_records(parse_records(files), keep_file_time)


def stage_records(records: DataFrame, keep_file_time: bool = False) -> DataFrame:
    """Staged rows from ``parse_records`` output (well-formed records only)."""
    parsed = records.filter(F.size("fields") == F.size("header"))
    bound = {
        staged: _bind(F.col("header"), F.col("fields"), header)
        for header, staged in RESULT_COLUMNS.items()
    }
    version, submitter, source = _provenance(F.col("path"))
    bound.update(engine_version=version, submitter=submitter, file_source=source)
    columns = [bound[name].alias(name) for name in STAGED_ORDER]
    if keep_file_time and "modified_at" in parsed.columns:
        columns.append(F.col("modified_at").alias("submitted_at"))
    return parsed.select(*columns)


def validate_result_files(files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Findings about malformed files and records: ``path, record_no, reason``.

    ``not_csv`` for a path that is not a result file; ``header`` for a result
    file whose header lacks a required column; ``field_count`` for a record
    whose field count differs from the header's; ``unit`` for a well-formed
    record whose unit is not a known one.  File-level findings have a NULL
    record number.  ``records`` may pass in ``parse_records(files)`` already
    computed, so a load parses each file once.
    """
    not_csv = files.filter(~is_result_path(F.col("path"))).select(
        "path", F.lit(None).cast("int").alias("record_no"), F.lit("not_csv").alias("reason")
    )
    required = F.array(*[F.lit(name) for name in RESULT_COLUMNS])
    text = F.regexp_replace(
        F.regexp_replace(F.col("content"), "^﻿", ""), "\r\n", "\n"
    )
    first_record = F.regexp_extract(text, _RECORD, 1)
    header_names = F.transform(
        _fields(first_record), lambda h: F.lower(F.coalesce(h, F.lit("")))
    )
    bad_header = (
        files.filter(is_result_path(F.col("path")))
        .filter(F.size(F.array_except(required, header_names)) > 0)
        .select("path", F.lit(None).cast("int").alias("record_no"), F.lit("header").alias("reason"))
    )
    if records is None:
        records = parse_records(files.select("path", "content"))
    complete = F.size(F.array_except(required, F.col("header"))) == 0
    unit = _bind(F.col("header"), F.col("fields"), "proof_unit")
    record_findings = records.filter(complete).select(
        "path",
        "record_no",
        F.when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(~F.coalesce(unit.isin(KNOWN_UNITS), F.lit(False)), F.lit("unit"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())
    return not_csv.unionByName(bad_header).unionByName(record_findings)


def _decoded_path() -> Column:
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def read_result_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder tree of result files as ``path, content, modified_at``.

    Every file below ``root`` becomes one row holding its whole text, so the
    parser sees quoted line breaks intact.  Paths come back decoded (``+`` and
    spaces as written); callers keep only ``.csv`` files.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    return raw.select(
        _decoded_path().alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def list_result_tree(spark: SparkSession, root: str) -> DataFrame:
    """``path, modified_at`` of every file below ``root``, named as ``read_result_tree`` does; opens none."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(_decoded_path().alias("path"), F.col("modificationTime").alias("modified_at"))


# Reference SQL (DuckDB dialect): provenance of each result file from its path.
INGEST_PROVENANCE_SQL = """
SELECT path AS file_source, string_split(path, '/')[-3] AS engine_version,
       string_split(path, '/')[-2] AS submitter
FROM result_files WHERE ends_with(path, '.csv')
"""
