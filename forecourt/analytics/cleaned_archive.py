"""Archive of cleaned reports, with incremental corrections for late-arriving station details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.cleaning import KEPT, SITE_KEY, label_reports
from forecourt.operators.joins import lookup
from forecourt.schemas import (
    ARRIVAL_ORDER,
    PRICE_FIELDS,
    RECORD_SCHEMA,
    STATION_DETAILS,
    STATION_DETAILS_SCHEMA,
)
from forecourt.sources.batch_log import SEED_BATCH
from forecourt.sources.folders import materialize
from forecourt.sources.keyed_table import KeyedTable

_REPORT_SCHEMA = (
    f"poll_id BIGINT, pos BIGINT, {RECORD_SCHEMA}, outcome STRING, old_outcome STRING"
)


class CleanedArchive:
    """Stores each report with its station and outcome. A report moves between ``clean`` and ``rejects`` in one write.

    A correction revalidates only reports from changed stations and others at the same sites, and upserts changed rows.
    An interrupted correction must be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._stations = KeyedTable(
            spark,
            f"{folder}/stations",
            f"code STRING, {STATION_DETAILS_SCHEMA}",
            ["code"],
        )
        self._reports = KeyedTable(
            spark, f"{folder}/reports", _REPORT_SCHEMA, ARRIVAL_ORDER
        )

    def build(self, reports: DataFrame, stations: DataFrame) -> None:
        """Seed the archive by cleaning the reports against ``stations`` (one row per ``code``). Later calls are no-ops."""
        self._stations.upsert(SEED_BATCH, stations)
        if not self._reports.has(SEED_BATCH):
            labelled = _label(
                reports.select(*ARRIVAL_ORDER, *PRICE_FIELDS), self._stations.read()
            )
            self._reports.upsert(
                SEED_BATCH, labelled.withColumn("old_outcome", F.lit(None))
            )

    def correct(self, stations: DataFrame) -> DataFrame:
        """Upsert station details (one row per ``code``) and return the reports whose outcome or cleaned row changed."""
        version = self._reports.next_batch_id()
        self._stations.upsert(
            version,
            stations.select("code", *STATION_DETAILS).subtract(
                self._stations.read(version)
            ),
        )
        affected_stations = materialize(self._affected_stations(version))
        codes = affected_stations.selectExpr("code AS stationcode")
        existing = self._reports.read(
            version, matching=codes, without=[*STATION_DETAILS, "old_outcome"]
        )
        relabelled = _label(
            materialize(existing.withColumnRenamed("outcome", "old_outcome")),
            affected_stations,
        )
        self._reports.upsert(
            version,
            relabelled.filter(
                F.col("is_changed") | (F.col("outcome") != F.col("old_outcome"))
            ),
        )

        was_valid = F.col("old_outcome") == KEPT
        is_valid = F.col("outcome") == KEPT
        action = (
            F.when(was_valid & is_valid, "refreshed")
            .when(is_valid, "recovered")
            .when(was_valid, "withdrawn")
            .when(F.col("outcome") != F.col("old_outcome"), "reclassified")
        )
        outcome_cols = (
            action.alias("action"),
            "old_outcome",
            F.col("outcome").alias("new_outcome"),
        )
        corrected = self._reports.upserted(version).select(
            *ARRIVAL_ORDER, *outcome_cols, *PRICE_FIELDS, *STATION_DETAILS
        )
        return corrected.filter(F.col("action").isNotNull())

    def clean(self) -> DataFrame:
        return (
            self._reports.read()
            .filter(F.col("outcome") == KEPT)
            .drop("outcome", "old_outcome")
        )

    def rejects(self) -> DataFrame:
        return self._reports.read().filter(F.col("outcome") != KEPT).drop("old_outcome")

    def _affected_stations(self, version: int) -> DataFrame:
        """Return the stations changed in ``version``, flagged ``is_changed``, plus others at their old or new sites."""
        changed = self._stations.upserted(version)
        previous = materialize(self._stations.read(version))
        sites = (
            previous.join(changed, "code", "left_semi")
            .unionByName(changed)
            .select(*SITE_KEY)
            .distinct()
        )
        colocated = lookup(previous, sites, SITE_KEY, "left_semi").join(
            changed, "code", "left_anti"
        )
        return changed.withColumn("is_changed", F.lit(True)).unionByName(
            colocated.withColumn("is_changed", F.lit(False))
        )


def _label(reports: DataFrame, stations: DataFrame) -> DataFrame:
    return label_reports(
        reports, materialize(stations.withColumn("stationcode", F.col("code")))
    )
