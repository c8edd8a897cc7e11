"""Read CSV exports with differing headers: validate headers, match columns by name and quarantine bad input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    size,
    struct,
    to_json,
    transform,
    when,
)

from starloom.functions import kinds
from starloom.functions.text import quoted, safe_name
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.numbering import running_total
from starloom.operators.reshape import with_pushdown_barrier, union_all
from starloom.session import checkpoint, run_in_parallel
from starloom.sources.csv_records import (
    extract_fields,
    file_name,
    extract_header,
    extract_records,
    split_records,
)
from starloom.spec import OTHER_CELLS, ROW_NO, CatalogSpec
from starloom.storage import Folder

# Field values that spreadsheet and DataFrame tools write for null, matched against the whole field.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Files up to this size are parsed whole, without a shuffle. Larger files are parsed in splits, with the same result.
MAX_WHOLE_FILE_BYTES = 64 << 20
BYTES_PER_TASK = 32 << 20

RESERVED_NAMES = ("id", "")


@dataclass(frozen=True)
class CsvScan:
    """A set of parsed CSV files.

    Attributes:
        files: One row per ``file``: its raw ``header``, the sanitized ``names`` and their ``problems``.
        records: One row per data record: ``file``, 1-based ``record_no``, ``fields``, the header's
            ``names``, and the rejection ``reason``, which is null for valid records.
    """

    spec: CatalogSpec
    files: DataFrame
    records: DataFrame

    def header_fields(self) -> DataFrame:
        """Return ``file``, ``position``, ``header`` and ``column_name`` for every header field."""
        fields_df = self.files.select("file", posexplode(arrays_zip("header", "names")))
        return fields_df.selectExpr(
            "file", "pos + 1 AS position", "col.header", "col.names AS column_name"
        )

    def header_problems(self) -> DataFrame:
        """Return ``file``, ``problem``, ``column_name`` and ``occurrences`` for every header validation error."""
        return self.files.select("file", inline("problems"))

    def ragged_records(self) -> DataFrame:
        """Return records whose field count differs from the header's, labeled as padded or quarantined."""
        field_counts_df = self.records.selectExpr(
            "file",
            "record_no",
            "size(names) AS header_fields",
            "size(fields) AS record_fields",
            "fields",
        )
        action = F.expr("if(record_fields < header_fields, 'padded', 'quarantined')")
        return field_counts_df.filter("record_fields != header_fields").withColumn(
            "action", action
        )

    def quarantine(self) -> DataFrame:
        """Return ``file``, ``record_no`` (0 for a header), ``reason`` and ``fields`` for every rejected record."""
        headers_df = self.files.select(
            "file",
            F.expr("0L AS record_no"),
            _header_error().alias("reason"),
            F.expr("header AS fields"),
        )
        return headers_df.unionByName(self.records.drop("names")).filter(
            "reason IS NOT NULL"
        )

    def log(self) -> DataFrame:
        """Return one row per ``file`` with its ``status`` and ``records``, ``loaded`` and ``quarantined`` counts."""
        status_df = self.files.selectExpr(
            "file", "if(size(problems) = 0, 'loaded', 'rejected') AS status"
        )
        return (
            union_all(
                status_df, self.records.selectExpr("file", "reason IS NULL AS accepted")
            )
            .groupBy("file")
            .agg(
                F.expr("max(status) AS status"),
                F.expr("count(accepted) AS records"),
                F.expr("count_if(accepted) AS loaded"),
                F.expr("count_if(NOT accepted) AS quarantined"),
            )
        )

    def column_names(self) -> list[str]:
        """Return the column names of all files with a valid header, in order of first appearance.

        If ``spec.cells`` is set, all unlisted columns are collapsed into ``other_cells``.
        """
        df = self.files.filter("size(problems) = 0").select("file", posexplode("names"))
        if self.spec.cells:
            df = df.withColumn(
                "col", when(self._is_listed(df.col), df.col).otherwise(OTHER_CELLS)
            )
        first_seen_df = df.groupBy("col").agg(
            F.min(struct(*_file_order(), "pos")).alias("first")
        )
        return [row.col for row in first_seen_df.orderBy("first").collect()] or list(
            self.spec.required_columns
        )

    def rows(self, columns: Sequence[str]) -> DataFrame:
        """Return ``file``, ``record_no`` and the requested columns for every valid record.

        Absent columns, missing trailing fields and null markers become null. Column names reserved by
        the library get the prefix 'source_'. If ``spec.cells`` is set, ``other_cells`` is a JSON object
        of the record's non-null values in unlisted columns, keyed by sanitized column name.
        """

        def get_field(name: Column, index: Column) -> Column:
            # Most files have the usual column order, so try the expected index before searching the header.
            header_index = (array_position("names", name) - 1).cast("int")
            return get(
                "fields",
                when(get("names", index) == name, index).otherwise(header_index),
            )

        reserved_names = {"file", "record_no", ROW_NO, *self.spec.generated_columns}
        output_names = [
            f"source_{name}" if name in reserved_names else name for name in columns
        ]
        cells = transform(transform(lit(list(columns)), get_field), _nullify_markers)
        exprs = {name: f"_cells[{index}]" for index, name in enumerate(output_names)}
        valid_df = self._accepted().withColumn("_cells", cells)
        if self.spec.cells and OTHER_CELLS in exprs:
            valid_df, exprs[OTHER_CELLS] = (
                valid_df.withColumn("_others", self._other_cells()),
                "_others",
            )
        return valid_df.selectExpr(
            "file",
            "record_no",
            *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items()),
        )

    def export(self) -> DataFrame:
        """Combine all valid records into one export, numbered by file and then by position in the file."""

        def compute_row_offsets() -> DataFrame:
            counts_df = self.records.groupBy("file").agg(
                F.max("record_no").alias("records")
            )
            ranked_df = counts_df.orderBy(*_file_order()).withColumn(
                "rank", monotonically_increasing_id()
            )
            totals_df = running_total(
                checkpoint(ranked_df), "rank", "records", "last_row"
            )
            return broadcast_if_small(
                totals_df.selectExpr("file", "last_row - records AS _rows_before")
            )

        columns, offsets_df = run_in_parallel(
            self.files.sparkSession, self.column_names, compute_row_offsets
        )
        df = self.rows(columns)
        cells = map(quoted, df.drop("file", "record_no").columns)
        return lookup_join(df, offsets_df, ["file"], "left").selectExpr(
            f"_rows_before + record_no AS {ROW_NO}", *cells
        )

    def column_kinds(self) -> DataFrame:
        """Infer the data type (``kind``) of each ``column_name`` separately for each ``file``."""
        cells_df = self._accepted().select(
            "file", inline(arrays_zip("names", "fields"))
        )
        type_flags = bit_or(kinds.shape(_nullify_markers(col("fields"))))
        by_column = cells_df.groupBy("file", col("names").alias("column_name"))
        return by_column.agg(kinds.infer_kind_from_flags(type_flags).alias("kind"))

    def _is_listed(self, name: Column) -> Column:
        return name.isin(*self.spec.cells, *self.spec.required_columns)

    def _other_cells(self) -> Column:
        entries = arrays_zip(
            "names", transform("fields", _nullify_markers).alias("cell")
        )
        extra_entries = F.filter(
            entries,
            lambda entry: ~self._is_listed(entry["names"]) & entry["cell"].isNotNull(),
        )
        return nullif(to_json(map_from_entries(extra_entries)), lit("{}"))

    def _accepted(self) -> DataFrame:
        return self.records.filter("reason IS NULL")


def scan_contents(contents_df: DataFrame, spec: CatalogSpec) -> CsvScan:
    """Parse a DataFrame that holds one whole file per row, in ``file`` and ``content`` columns."""
    content = col("content")
    headers_df = with_pushdown_barrier(contents_df, "record", extract_header(content))
    files_df = _describe_headers(_split_fields(headers_df), spec)
    raw_df = files_df.withColumn("fault", _header_error()).select(
        "file", "names", "fault", _explode_records(content)
    )
    return CsvScan(
        spec,
        files_df.drop("content"),
        _validate_records(_split_fields(raw_df.filter("record_no > 0"))),
    )


def scan_folder(
    spark: SparkSession,
    path: str,
    spec: CatalogSpec,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> CsvScan:
    """Parse the UTF-8 files directly inside a folder, or a single file. Files are identified by name."""
    files_df = spark.read.format("binaryFile").load(path)
    total_bytes = Folder(spark, path).size()
    # Size partitions by actual bytes, because Spark assumes a 4 MB open cost for even a tiny file.
    num_tasks = max(
        total_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    parsed_df = parse_contents(
        select_small_files(files_df, whole_file_bytes).coalesce(num_tasks)
    )
    if (
        total_bytes > whole_file_bytes
        and files_df.filter(col("length") > whole_file_bytes)
        .coalesce(num_tasks)
        .count()
    ):
        lines_df = spark.read.text(path, lineSep="\n").filter(
            col("_metadata.file_size") > whole_file_bytes
        )
        parsed_df = parsed_df.union(parse_lines(lines_df))
    return validate_parsed_files(_list_input_files(files_df), parsed_df, spec)


def select_small_files(binary_files_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return ``file`` and ``content`` for files that are small enough to be parsed whole."""
    small_files_df = binary_files_df.filter(col("length") <= max_bytes)
    return small_files_df.selectExpr(
        "substring_index(path, '/', -1) AS file", "string(content) AS content"
    )


def parse_contents(contents_df: DataFrame) -> DataFrame:
    """Parse and checkpoint `select_small_files` output as ``file``, ``record_no`` (0 for the header) and ``fields``."""
    return checkpoint(
        _split_fields(contents_df.select("file", _explode_records(col("content"))))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and checkpoint an LF-delimited text scan of large files, with the same columns as `parse_contents`."""
    return checkpoint(_split_fields(split_records(lines_df)))


def validate_parsed_files(
    paths_df: DataFrame, parsed_df: DataFrame, spec: CatalogSpec
) -> CsvScan:
    """Validate parsed files. ``paths_df`` lists every input ``path``, because empty files produce no records."""
    headers_df = parsed_df.filter("record_no = 0").drop("record_no")
    files_df = checkpoint(
        _describe_headers(
            paths_df.select(file_name(col("path"))).join(headers_df, "file", "left"),
            spec,
        )
    )
    lookup_df = broadcast_if_small(
        files_df.select("file", "names", _header_error().alias("fault"))
    )
    return CsvScan(
        spec,
        files_df,
        _validate_records(
            lookup_join(parsed_df.filter("record_no > 0"), lookup_df, ["file"])
        ),
    )


def file_number(name: Column) -> Column:
    """Extract the numeric prefix of a file name, or null if it has none."""
    return regexp_extract(name, r"^-?[0-9]+", 0).try_cast("bigint")


def _file_order() -> list[Column]:
    """Return the file sort keys: numeric prefix, so that '9.csv' precedes '10.csv', and then name."""
    return [file_number(col("file")).alias("number"), col("file")]


def _describe_headers(headers_df: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Validate headers, replacing ``fields`` (null if there is no header) with ``header``, ``names``, ``problems``."""

    def build_problems(problem_type: str, names: Column) -> Column:
        def build_problem(name: Column) -> Column:
            occurrences = size("names") - size(array_remove("names", name))
            return struct(lit(problem_type), name, occurrences)

        problems = transform(names, build_problem)
        return problems.cast(
            "array<struct<problem: string, column_name: string, occurrences: int>>"
        )

    duplicate_names = F.expr(
        "array_distinct(filter(names, (name, slot) -> array_position(names, name) <= slot))"
    )
    all_problems = concat(
        build_problems("duplicate", duplicate_names),
        build_problems("reserved", array_intersect("names", lit(list(RESERVED_NAMES)))),
        build_problems(
            "missing", array_except(lit(list(spec.required_columns)), "names")
        ),
    )
    raw_df = headers_df.withColumn("header", coalesce("fields", array())).drop("fields")
    sanitized_df = with_pushdown_barrier(
        raw_df, "names", transform("header", safe_name)
    )
    return with_pushdown_barrier(sanitized_df, "problems", all_problems)


def _header_error() -> Column:
    problems_sql = "array_join(transform(problems, p -> concat(p.problem, ' [', p.column_name, ']')), ', ')"
    message = F.expr(f"'bad header: ' || {problems_sql}")
    return when(size("header") == 0, "no header").when(size("problems") > 0, message)


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a DataFrame. The file list stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def _explode_records(content: Column) -> Column:
    return posexplode(extract_records(content)).alias("record_no", "record")


def _split_fields(records_df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        records_df, "fields", extract_fields(col("record"))
    ).drop("record")


def _validate_records(records_df: DataFrame) -> DataFrame:
    reason_sql = "coalesce(fault, if(size(fields) > size(names), 'more fields than the header', null)) AS reason"
    return records_df.selectExpr(
        "file", "bigint(record_no) AS record_no", "names", "fields", reason_sql
    )


def _nullify_markers(field: Column) -> Column:
    return when(~field.isin(*NULL_MARKERS), field)
