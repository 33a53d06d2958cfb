"""Structured Streaming jobs: incremental bronze ingest and continuous scoring.

None needs a state store or watermark: each arriving row is handled on its own, and
present assessments are merged into a table by key. Progress lives in the checkpoint folder and the
file sink commits each micro-batch once, so a stopped and restarted query
resumes where it ended without losing or repeating rows. ``available_now``
runs process what has arrived and stop, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillage import schemas
from tillage.operators import applications as apps
from tillage.operators import farm, models, scoring
from tillage.operators.merge import MergeTable
from tillage.operators.versions import latest_per_key
from tillage.plans.applications import ASSESSMENT_COLUMNS, assess_applications


# The most input that a micro-batch takes, so that a large backlog is worked off in steps.
BATCH_BYTES = 64 * 2**30


def _arriving(spark: SparkSession, schema: StructType, source: str) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)


def _triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _start(
    df: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    return _triggered(writer, available_now).start(sink)


def ingest_environment_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving provider reading files to the bronze environment table, as given."""
    stream = _arriving(spark, schemas.FARM_ENVIRONMENT_RAW, source)
    return _start(stream, table, checkpoint, available_now)


def assess_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Assess each arriving application delivery as the batch assessment would.

    The model is loaded once for the whole run; deliveries are not
    de-duplicated, so each input row gives exactly one output row.
    """
    stream = _arriving(spark, schemas.APPLICATIONS, source)
    model = models.load_model(model_path)
    assessed = assess_applications(apps.validate_applications(stream), model)
    columns = ["application_id", "ingested_at", *ASSESSMENT_COLUMNS[1:]]
    return _start(assessed.select(*columns), sink, checkpoint, available_now)


def live_assessments_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    present: MergeTable,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the present assessment of every application in ``present`` as rows and corrections arrive.

    ``present`` is keyed on application_id and ordered by ingested_at, so the order of arrival
    doesn't matter and a micro-batch that a restart repeats changes nothing. It can be read
    at any time while the stream runs.
    """
    model = models.load_model(model_path)

    def assess(arrived: DataFrame, _batch: int) -> None:
        newest = latest_per_key(arrived, present.keys, [F.col(present.order_by).desc()])
        assessed = assess_applications(apps.validate_applications(newest), model)
        present.merge(assessed.select("application_id", "ingested_at", *ASSESSMENT_COLUMNS[1:]))

    stream = _arriving(spark, schemas.APPLICATIONS, source)
    writer = stream.writeStream.foreachBatch(assess).option("checkpointLocation", checkpoint)
    return _triggered(writer, available_now).start()


def score_details_stream(
    spark: SparkSession,
    source: str,
    calibration: scoring.Calibration,
    environment: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each arriving farmer-details row with a stored calibration.

    ``environment`` is a snapshot with one row per farmer (latest rainfall and
    soil reading); it is joined to the stream on farmer_id. Rows without a
    valid key are dropped; duplicates are kept.
    """
    stream = _arriving(spark, schemas.FARM_DETAILS_RAW, source)
    typed = farm.cast_farm_metrics(stream).where(F.col("farmer_id").isNotNull())
    joined = typed.join(
        environment.select("farmer_id", "rainfall", "soil_quality"), "farmer_id", "left"
    )
    scored = scoring.score_new_farms(joined, calibration)
    out = scored.select("farmer_id", "submitted_at", "composite", "synthetic_agri_cibil")
    return _start(out, sink, checkpoint, available_now)

