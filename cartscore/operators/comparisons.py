"""Comparisons between regions, between checkpoints, and between training and scoring."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartscore.functions.columns import named
from cartscore.functions.numbers import sigmoid
from cartscore.functions.regions import region_or_unknown
from cartscore.functions.segments import credit_score, assign_segment
from cartscore.models.checkpoint import Checkpoint
from cartscore.operators.features import high_value_flag, median_ticket
from cartscore.operators.ordering import group_medians
from cartscore.operators.scoring import build_scorable_features
from cartscore.schemas import LABEL_COL


def region_behaviour(profiles: DataFrame) -> DataFrame:
    """Compute credit propensity, mean and exact median ticket, card use and delivery time by region."""
    customers = profiles.withColumn("region", region_or_unknown())
    means = customers.groupBy("region").agg(
        *named(
            customers="count(*)",
            positives=f"count_if({LABEL_COL} = 1)",
            mean_ticket="avg(ticket_promedio_historico)",
            card_share="avg(uso_credito_historico)",
            mean_delivery_days="avg(dias_entrega_promedio)",
        )
    )
    medians = group_medians(customers, "ticket_promedio_historico", by=["region"])
    return means.join(medians, "region", "left").selectExpr(
        "region",
        "customers",
        "positives",
        "positives / customers AS positive_rate",
        "mean_ticket",
        "median AS median_ticket",
        "card_share",
        "mean_delivery_days",
    )


def region_neighbours(spark: SparkSession, checkpoint: Checkpoint) -> DataFrame:
    """Return each region's learned `embedding`, its `nearest_region` and their Euclidean `distance`.

    Regions with similar embeddings have a similar effect on the network's predictions.
    """
    names = checkpoint.space.region_names
    embeddings = checkpoint.network.region_embedding

    def build_neighbour_row(code: int) -> tuple:
        region_fields = names[code], embeddings[code].tolist()
        if len(names) == 1:
            return *region_fields, None, None
        distances = np.linalg.norm(embeddings - embeddings[code], axis=1)
        distances[code] = np.inf
        return *region_fields, names[distances.argmin()], distances.min()

    def find_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [build_neighbour_row(code) for code in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, to_arrow_type(schema))
            )

    schema = StructType.fromDDL(
        "region string, embedding array<double>, nearest_region string, distance double"
    )
    return spark.range(len(names)).mapInArrow(find_neighbours, schema)


def segment_migration(
    profiles: DataFrame, old: Checkpoint, new: Checkpoint
) -> DataFrame:
    """Summarise customer segment transitions between two checkpoints in a single scan."""
    scored = build_scorable_features(profiles).withColumns(
        {"before": sigmoid(old.logit()), "after": sigmoid(new.logit())}
    )
    before, after = col("before"), col("after")
    score_change = credit_score(after) - credit_score(before)
    return scored.groupBy(
        *named(old_segment=assign_segment(before), new_segment=assign_segment(after))
    ).agg(
        *named(
            customers="count(*)",
            mean_score_change=avg(score_change),
            max_score_change=F.max(F.abs(score_change)),
        )
    )


def train_serve_skew(profiles: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Measure the training-serving skew caused by the two definitions of the high-value flag.

    For each (training, serving) flag pair, report the profile count, how many would change segment
    if scored with the training flag, and the mean absolute change in probability.
    """
    training_flag = high_value_flag(col("ticket_maximo"), median_ticket(profiles))
    probability = sigmoid(checkpoint.logit())
    scored = (
        build_scorable_features(profiles)
        .withColumns({"served": probability, "serving_flag": expr("int(alto_valor)")})
        .withColumn("alto_valor", training_flag)
        .withColumns({"trained": probability, "training_flag": expr("int(alto_valor)")})
    )
    served = col("served")
    trained = col("trained")
    diffs = named(
        changed=assign_segment(served) != assign_segment(trained),
        shift=F.abs(served - trained),
    )
    all_flag_pairs = profiles.sparkSession.range(4, numPartitions=1).selectExpr(
        "int(id DIV 2) AS training_flag", "int(id % 2) AS serving_flag"
    )
    return (
        scored.select("training_flag", "serving_flag", *diffs)
        .unionByName(all_flag_pairs, allowMissingColumns=True)
        .groupBy("training_flag", "serving_flag")
        .agg(
            *named(
                profiles="count(shift)",
                segment_changes="count_if(changed)",
                mean_shift="coalesce(avg(shift), 0D)",
            )
        )
    )
