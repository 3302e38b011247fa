"""Detect incidents from traffic features, using the operators' incident log as training labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from milepost.plans.cells import (
    CELL_KEYS,
    CONGESTED_BELOW_MPH,
    FIVE_MINUTES_S,
    aggregate_traffic_cells,
    with_neighbour_speeds,
)
from milepost.plans.models.learning import (
    TRAIN_CUTOFF_S,
    apply_classifier,
    features,
    fit_classifier,
)
from milepost.plans.safety.incidents import join_cells_to_incidents
from milepost.reports import all_not_null
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.tables import load, load_reports

# (segments downstream, slots later). An incident slows upstream traffic and thins it downstream.
NEIGHBOUR_CELL_OFFSETS = {
    "ahead": (1, 0),
    "behind": (-1, 0),
    "two_behind": (-2, 0),
    "last": (0, -1),
}


def build_incident_examples(reports: DataFrame) -> DataFrame:
    """Build one example per five-minute cell, with features from reports up to the end of its slot."""
    cells = aggregate_traffic_cells(
        reports, FIVE_MINUTES_S, F.min("spd").alias("slowest")
    )
    return with_neighbour_speeds(cells, FIVE_MINUTES_S, NEIGHBOUR_CELL_OFFSETS).select(
        *CELL_KEYS,
        features(
            col("speed"),
            log("n_reports"),
            col("slowest") == 0,
            col("ahead") - col("speed"),
            *map(_speed_deficit, ["speed", "slowest", *NEIGHBOUR_CELL_OFFSETS]),
        ),
    )


def add_incident_labels(examples: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``label``: whether an incident was open in the cell's segment during its slot."""
    incident_cells = join_cells_to_incidents(
        examples.select(*CELL_KEYS), incidents, FIVE_MINUTES_S
    )
    labels = incident_cells.select(*CELL_KEYS).distinct().withColumn("label", lit(True))
    return examples.join(labels, list(CELL_KEYS), "left").withColumn(
        "label", all_not_null("label")
    )


def score_incidents(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the saved model's predicted probability of an incident in the cell."""
    return apply_classifier(examples, model_path).withColumn(
        "score", col("probability")[1]
    )


def incident_detection_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an incident classifier, and score the cells after the training cutoff."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/incident_detector"
    cells = checkpoint_to_shared_folder(
        build_incident_examples(load_reports(spark, data_dir))
    )
    examples = checkpoint_to_shared_folder(
        add_incident_labels(cells, load(spark, data_dir, "incident_log"))
    )
    is_train = col("slot_start") < TRAIN_CUTOFF_S
    fit_classifier(examples.filter(is_train), 2, model_path)
    scored = score_incidents(examples.filter(~is_train), model_path)
    return scored.select(*CELL_KEYS, col("label").alias("is_logged"), "score")


def _speed_deficit(speed: str) -> Column:
    return greatest(CONGESTED_BELOW_MPH - col(speed), lit(0))
