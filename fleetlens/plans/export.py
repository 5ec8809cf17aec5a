"""Export the visibility report as per-company CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import Folder, resolve_output_folder
from fleetlens.plans.reports import visibility_report
from fleetlens.sources import schemas
from fleetlens.sources.inputs import Source
from fleetlens.sources.tables import replace_folder
from fleetlens.sources.text_files import csv_reader, csv_writer

_MANIFEST_SCHEMA = (
    "company_id long, year int, month int, report_rows long, registrations long, rows_without_zone long, "
    "offline_seconds long, first_day date, last_day date"
)


def export_report(report: DataFrame, folder: Folder) -> DataFrame:
    """Replace ``folder/current`` with a new export and return its manifest.

    The export contains ``reports/company=<id>/period=<yyyy-mm>/*.csv`` and ``manifest/*.csv``. The
    manifest is computed from the written files, so a recipient can validate a delivery against it.
    """
    spark = folder.spark

    def write_export(export_folder: Folder) -> None:
        reports_path = (export_folder / "reports").path
        output = report.withColumns(
            {
                "company": F.col("company_id"),
                "period": F.format_string("%04d-%02d", "year", "month"),
            }
        )
        csv_writer(output.hint("rebalance", "company", "period")).partitionBy(
            "company", "period"
        ).csv(reports_path)
        exported = (
            csv_reader(spark, schemas.VISIBILITY_REPORT)
            .option("recursiveFileLookup", True)
            .csv(reports_path)
        )
        csv_writer(_build_manifest(exported)).csv((export_folder / "manifest").path)

    return csv_reader(spark, _MANIFEST_SCHEMA).csv(
        (replace_folder(folder, "current", write_export) / "manifest").path
    )


def _build_manifest(exported: DataFrame) -> DataFrame:
    return exported.groupBy("company_id", "year", "month").agg(
        F.count("*").alias("report_rows"),
        F.count_distinct("registration_num").alias("registrations"),
        F.count_if(F.col("zone").isNull()).alias("rows_without_zone"),
        F.sum("offline_duration").alias("offline_seconds"),
        F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"),
    )


def company_report_export(
    spark: SparkSession, source: Source, export_dir: str | None = None
) -> DataFrame:
    """Export the visibility report for all stored days, partitioned by company and month."""
    return export_report(
        visibility_report(spark, source),
        resolve_output_folder(spark, export_dir, "export"),
    )
