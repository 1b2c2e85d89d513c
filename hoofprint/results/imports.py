"""Merge historical results CSV exports with overlapping rows and differing schemas into one typed table.

An export is a file or a directory of files, plain or gzipped. Exports may lack IDs, so runners are matched exactly
on the natural key of date, course, off and horse.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoofprint.errors import InvalidRequest
from hoofprint.files import HadoopFileSystem
from hoofprint.functions.dates import iso_date
from hoofprint.functions.numbers import identifier, number, whole_number
from hoofprint.functions.sql import (
    Expr,
    columns,
    transform_array,
    aliased_columns,
    to_ddl,
)
from hoofprint.functions.text import null_if_empty, regexp_replace, trim
from hoofprint.results.fields import FIELDS
from hoofprint.scratch import materialize, materialize_with_metrics
from hoofprint.session import run_concurrently, defaults, get_shuffle_partitions
from hoofprint.sinks.batches import BatchStore
from hoofprint.sources.csv_headers import cells_by_name, read_by_header
from hoofprint.sources.listings import list_files

RUNNER_KEY_FIELDS = ("date", "course", "off", "horse")
RUNNER_KEY_COLUMNS = [FIELDS[name].column for name in RUNNER_KEY_FIELDS]
# Every field the library writes gets a typed column; unrecognized fields are kept as strings.
IMPORTED_TYPES = {
    **{field.column: field.type for field in FIELDS.values()},
    "other_fields": "map<string, string>",
    "exports": "int",
}
QUARANTINE_SCHEMA = "file string, record_no bigint, reason string, header array<string>, cells array<string>"

# A record takes about 1 KB in memory but only a few dozen bytes on disk, so Spark's default partitions are far too large.
RECORDS_PER_TASK = 200_000
SMALL_PARTITION_CONFIG = {"spark.sql.files.maxPartitionBytes": "16m"}

_CELL_EXPRS = cells_by_name(list(FIELDS))
_PARSERS_BY_TYPE = {
    "date": iso_date,
    "int": whole_number,
    "bigint": lambda text: identifier(trim(text)),
    "double": number,
}


@dataclass(frozen=True)
class ImportedResults:
    """Reader for the output of one published import."""

    spark: SparkSession
    folder: str

    def rows(self) -> DataFrame:
        """Return one row per runner, with the `IMPORTED_TYPES` schema."""
        return self.spark.read.schema(to_ddl(IMPORTED_TYPES)).parquet(
            f"{self.folder}/rows"
        )

    def quarantine(self) -> DataFrame:
        """Return the records whose runner key is missing, invalid or duplicated within their export."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            f"{self.folder}/quarantine"
        )


def _parse_field(name: str, text: Expr) -> Expr:
    """Parse a field's text into its declared type. A dash in a numeric field becomes null."""
    return _PARSERS_BY_TYPE.get(FIELDS[name].type, str)(
        regexp_replace(text, r"f\z") if name == "dist_f" else text
    )


def _list_export_files(spark: SparkSession, exports: Sequence[str]) -> DataFrame:
    """List the CSV files in the exports, each with the 1-based index of its export."""
    if missing := [
        export
        for export in exports
        if not HadoopFileSystem(spark, export).exists(export)
    ]:
        raise InvalidRequest(f"There is no export at {missing[0]}.")
    export_paths = [
        HadoopFileSystem(spark, export).uri_path(export) for export in exports
    ]
    exports_df = spark.createDataFrame(
        pa.table({"place": export_paths, "export": range(1, len(export_paths) + 1)})
    )
    segments = f"split({regexp_replace('path', '^[^/]*(//[^/]*)?')}, '/')"
    path_prefixes = f"transform({segments}, (step, at) -> array_join(slice({segments}, 1, at + 1), '/'))"
    files_df = list_files(spark, exports, "*.{csv,csv.gz}").selectExpr(
        "*", f"explode({path_prefixes}) AS place"
    )
    return files_df.join(exports_df, "place").drop("place")


def _validate_records(records: DataFrame, num_partitions: int) -> DataFrame:
    """Add the `RUNNER_KEY_COLUMNS` and a rejection `reason`, which is null for valid records."""
    is_key_missing = " OR ".join(
        f"{_CELL_EXPRS[name]} IS NULL" for name in RUNNER_KEY_FIELDS
    )
    keyed_df = records.withColumns(
        columns(
            **{
                FIELDS[name].column: _parse_field(name, _CELL_EXPRS[name])
                for name in RUNNER_KEY_FIELDS
            }
        )
    )
    key_columns = ["export", *RUNNER_KEY_COLUMNS]
    key_counts = (
        keyed_df.select(*key_columns)
        .dropna()
        .repartition(num_partitions, *key_columns)
        .groupBy(*key_columns)
        .count()
    )
    duplicate_keys, metrics = materialize_with_metrics(
        materialize, key_counts.filter("count > 1"), runners="count(*)"
    )
    if metrics["runners"] <= RECORDS_PER_TASK:
        duplicate_keys = F.broadcast(duplicate_keys)
    else:
        keyed_df = keyed_df.repartition(num_partitions, *key_columns)
    reason = f"""CASE WHEN {is_key_missing} THEN 'no_key' WHEN race_date IS NULL THEN 'bad_date'
                      WHEN count > 1 THEN 'repeated_runner' END"""
    return keyed_df.join(duplicate_keys, key_columns, "left").withColumns(
        columns(reason=reason)
    )


def _merged(valid_df: DataFrame, num_partitions: int) -> DataFrame:
    """Merge each runner's records, newest first. Fields absent from a record are null and fall back to older records."""
    raw_values = ", ".join(
        f"if(places[{index}] < 0, NULL, nvl({cell}, ''))"
        for index, cell in enumerate(_CELL_EXPRS.values())
    )
    other_fields = transform_array(
        "other_places", "struct(header[item] AS name, cells[item] AS text)"
    )
    newest_first = "sort_array(collect_list(struct(export, texts, others)), false)"
    coalesced_values = "aggregate(records.texts, records[0].texts, (newer, older) -> zip_with(newer, older, (a, b) -> nvl(a, b)))"
    parsed_values = {
        field.column: _parse_field(name, null_if_empty(f"texts[{index}]"))
        for index, (name, field) in enumerate(FIELDS.items())
    }
    deduplicated_fields = "filter(others, (other, at) -> array_position(others.name, other.name) = at + 1)"
    return (
        valid_df.select(
            "export",
            *RUNNER_KEY_COLUMNS,
            *aliased_columns(texts=f"array({raw_values})", others=other_fields),
        )
        .repartition(num_partitions, *RUNNER_KEY_COLUMNS)
        .groupBy(*RUNNER_KEY_COLUMNS)
        .agg(*aliased_columns(records=newest_first))
        .select(
            *aliased_columns(
                exports="size(records)",
                texts=coalesced_values,
                others="flatten(records.others)",
            )
        )
        .select(
            *aliased_columns(
                **parsed_values,
                other_fields=f"map_from_entries({deduplicated_fields})",
                exports="exports",
            )
        )
    )


def _select_rejected_records(validated_df: DataFrame) -> DataFrame:
    cells = "slice(cells, 1, size(header)) AS cells"
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        "path AS file", "record_no", "reason", "header", cells
    )


def import_exports(
    spark: SparkSession, exports: Sequence[str], path: str
) -> ImportedResults:
    """Merge the runners in `exports`, given oldest first, and publish them as a new build under `path`.

    Each value comes from the newest export that has both the runner and the field, even if the value is empty. The
    import is skipped if the source files are unchanged since the latest build.
    """
    if not exports:
        raise InvalidRequest("Give at least one export.")
    build_store = BatchStore(spark, path, "build")
    fs = HadoopFileSystem(spark, path)
    fingerprint_expr = "string(bit_xor(xxhash64(export, path, size, modified)))"
    export_count_expr = "size(collect_set(export))"
    files_df, metrics = materialize_with_metrics(
        materialize,
        _list_export_files(spark, exports),
        sources=fingerprint_expr,
        found=export_count_expr,
    )
    if metrics["found"] < len(exports):
        raise InvalidRequest(
            "Every export must be or hold a file named *.csv or *.csv.gz."
        )
    if metrics["sources"] not in map(fs.read_text, build_store.parts("SOURCES")[-1:]):
        records = read_by_header(exports, files_df, list(FIELDS), len(FIELDS))
        num_partitions = max(
            get_shuffle_partitions(spark), records.count() // RECORDS_PER_TASK + 1
        )
        with build_store.publishing() as staging_dir, defaults(
            spark, SMALL_PARTITION_CONFIG
        ):
            validated_df = _validate_records(records, num_partitions)
            fs.write_text(f"{staging_dir}/SOURCES", metrics["sources"])
            outputs = {
                "rows": _merged(validated_df.filter("reason IS NULL"), num_partitions),
                "quarantine": _select_rejected_records(validated_df),
            }
            run_concurrently(
                spark,
                *(
                    partial(df.write.parquet, f"{staging_dir}/{name}")
                    for name, df in outputs.items()
                ),
            )
    return ImportedResults(spark, build_store.folder(build_store.next_number() - 1))
