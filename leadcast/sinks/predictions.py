"""Read and write predictions as one JSON object per date, or as one CSV dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast import filesystem, schemas
from leadcast.operators.bounded import create_local_table
from leadcast.operators.skew import lookup_join
from leadcast.schemas import STRING, build_schema
from leadcast.session import materialize

# Output file names. The JSON template is formatted with the batch date.
JSON_NAME_TEMPLATE = "prediction_new_%s.json"
CSV_NAME = "prediction.csv"

_JSON_LINES_SCHEMA = build_schema(value=STRING, file=STRING)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "lineSep": "\n",
}


def write_daily_json(predictions: DataFrame, folder: str) -> None:
    """Overwrite one JSON object per ``batch_date``, mapping ``session_id`` to ``prediction``.

    Each object is written to the ``file=prediction_new_<date>.json`` partition under ``folder``,
    one entry per line. Large dates are written by multiple tasks, and their part files form the
    object when concatenated in name order. :func:`publish_daily_json` publishes it as a single
    file. Partitions for dates not in ``predictions`` are left unchanged.

    Args:
        predictions: One row per date and session. A date whose only row has a null ``session_id``
            is written as ``{}``.
    """
    predictions = materialize(
        predictions.select("batch_date", "session_id", "prediction")
    )
    id_bounds = predictions.groupBy("batch_date").agg(
        F.min("session_id").alias("first_id"), F.max("session_id").alias("last_id")
    )
    session_id = F.col("session_id")
    entry = F.regexp_replace(
        F.to_json(F.create_map(session_id, "prediction")), r"\A\{|\}\z", ""
    )
    line = F.concat(
        F.when(session_id == F.col("first_id"), "{").otherwise(" "),
        entry,
        F.when(session_id == F.col("last_id"), "}").otherwise(","),
    )
    (
        lookup_join(
            predictions, id_bounds, ["batch_date"], "inner", spread_by=["session_id"]
        )
        .withColumn(
            "file",
            F.format_string(JSON_NAME_TEMPLATE, F.col("batch_date").cast("string")),
        )
        .repartitionByRange("file", "session_id")
        .sortWithinPartitions("file", "session_id")
        .select(
            "file", F.when(session_id.isNull(), "{}").otherwise(line).alias("value")
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file")
        .text(folder)
    )


def read_daily_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read :func:`write_daily_json` output. Each ``{}`` yields a null session id and prediction."""
    entry = F.col("value").substr(F.lit(2), F.length("value") - 2)
    parsed = F.from_json(F.concat(F.lit("{"), entry, F.lit("}")), "map<string, int>")
    return _read_json_lines(spark, folder).select(
        _extract_batch_date("file"),
        F.explode_outer(parsed).alias("session_id", "prediction"),
    )


def publish_daily_json(spark: SparkSession, source_dir: str, output_dir: str) -> None:
    """Publish each :func:`write_daily_json` partition as one ``prediction_new_<date>.json`` file.

    One task per date streams its lines to a hidden staging file, which is then renamed atomically.
    Files for other dates are left unchanged.
    """
    line = F.col("value")
    with filesystem.own_folder(spark, output_dir) as staging_dir:
        (
            _read_json_lines(spark, source_dir)
            .repartition("file")
            .sortWithinPartitions(
                "file", ~line.startswith("{"), line.endswith("}"), line
            )
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file")
            .text(staging_dir, compression="none")
        )
        for partition in _list_date_partitions(spark, staging_dir):
            (part_file,) = filesystem.list_names(spark, f"{staging_dir}/{partition}")
            target_path = f"{output_dir}/{partition.removeprefix('file=')}"
            filesystem.replace_file(
                spark, f"{staging_dir}/{partition}/{part_file}", target_path
            )


def read_published_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return each published file's name, date, entry count, positive count and raw content."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=JSON_NAME_TEMPLATE % "*"
    )
    contents = files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "string(content) AS body"
    )
    values = F.map_values(F.from_json("body", "map<string, int>"))
    return contents.select(
        "file_name",
        _extract_batch_date("file_name"),
        F.size(values).cast("bigint").alias("entry_count"),
        F.size(F.array_remove(values, 0)).cast("bigint").alias("positives"),
        "body",
    )


def write_csv(predictions: DataFrame, folder: str) -> None:
    """Overwrite ``prediction.csv`` under ``folder``. Each part file includes a header row."""
    writer = predictions.select(*schemas.PREDICTIONS_SCHEMA.names).write.options(
        **_CSV_OPTIONS
    )
    writer.csv(f"{folder}/{CSV_NAME}", mode="overwrite")


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written by :func:`write_csv`."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        f"{folder}/{CSV_NAME}", schemas.PREDICTIONS_SCHEMA
    )


def _list_date_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in filesystem.list_names(spark, folder)
        if name.startswith("file=")
    ]


def _read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    if not _list_date_partitions(spark, folder):
        return create_local_table(spark, [], _JSON_LINES_SCHEMA)
    return spark.read.schema(_JSON_LINES_SCHEMA).text(folder)


def _extract_batch_date(file_name_column: str) -> Column:
    date_str = F.regexp_extract(file_name_column, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return date_str.try_cast("date").alias("batch_date")
