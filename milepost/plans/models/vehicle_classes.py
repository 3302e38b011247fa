"""Predict vehicle class from driving behaviour to impute missing registry values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    lower,
    trim,
    when,
)

from milepost.operators.joins import broadcast_if_small
from milepost.plans.cells import CONGESTED_BELOW_MPH
from milepost.plans.models.learning import apply_classifier, features, fit_classifier
from milepost.reports import (
    SEGMENT_KEYS,
    TRAVEL_LANES,
    all_not_null,
    is_plausible,
    is_through_traffic,
)
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.tables import load, load_reports

CLASSES = ("car", "van", "truck", "bus", "motorcycle")
# Vehicles whose id is divisible by this form the holdout set for measuring accuracy.
HOLDOUT_MODULUS = 5


def build_vehicle_examples(reports: DataFrame) -> DataFrame:
    """Build one example per vehicle from its lane usage and speed relative to free-flow traffic."""
    is_free_flow = is_through_traffic() & (col("spd") >= CONGESTED_BELOW_MPH)
    road_speeds = (
        reports.filter(is_free_flow)
        .groupBy(*SEGMENT_KEYS)
        .agg(avg("spd").alias("road_speed"))
    )
    relative_speed = col("spd") / col("road_speed") - 1
    return (
        reports.filter(is_plausible())
        .join(
            broadcast_if_small(checkpoint_to_shared_folder(road_speeds)),
            list(SEGMENT_KEYS),
            "left",
        )
        .groupBy("vid")
        .agg(
            features(
                avg(when(is_free_flow, relative_speed)),
                F.max(relative_speed),
                avg("spd"),
                F.max("spd"),
                log(count("*")),
                *(count_if(col("lane") == lane) / count("*") for lane in TRAVEL_LANES),
            )
        )
    )


def add_class_labels(examples: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``known_class`` (the declared class, if in ``CLASSES``) and its index as ``label``."""
    declared_class = lower(trim("vehicle_class"))
    labels = vehicles.filter(declared_class.isin(*CLASSES)).select(
        "vid",
        declared_class.alias("known_class"),
        (array_position(lit(list(CLASSES)), declared_class) - 1).alias("label"),
    )
    return examples.join(labels, "vid", "left")


def predict_classes(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_class``, the most likely class according to the saved model."""
    class_name = lit(list(CLASSES))[col("prediction").cast("int")]
    return apply_classifier(examples, model_path).withColumn(
        "predicted_class", class_name
    )


def vehicle_class_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a vehicle classifier, then predict a class for every observed vehicle."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/vehicle_classes"
    examples = build_vehicle_examples(load_reports(spark, data_dir))
    in_training = all_not_null("known_class") & (col("vid") % HOLDOUT_MODULUS != 0)
    labelled = checkpoint_to_shared_folder(
        add_class_labels(examples, load(spark, data_dir, "vehicles"))
    )
    fit_classifier(labelled.filter(in_training), len(CLASSES), model_path)
    return predict_classes(labelled, model_path).select(
        "vid", "known_class", in_training.alias("in_training"), "predicted_class"
    )
