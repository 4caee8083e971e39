"""Campaign reports over scored profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cartscore.functions.columns import named
from cartscore.functions.numbers import safe_divide
from cartscore.functions.segments import (
    MAX_SCORE,
    SEGMENTS,
    conversion_rate,
    is_candidate,
    assign_segment,
)
from cartscore.operators.ordering import range_partition, with_running_totals
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY, SCORE_SCHEMA
from cartscore.session import cached, create_small_df

MAX_LISTED_CANDIDATES = 10


def _score_desc_order() -> list[Column]:
    return [desc("score_credito"), asc(CUSTOMER_KEY)]


def _count_by_segment(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("segmento").agg(count("*").alias("customers"))


def segment_distribution(scored_df: DataFrame) -> DataFrame:
    """Return each segment's size, share and size rank. The global windows cover at most five rows."""
    size_window = Window.orderBy(desc("customers"), "segmento")
    return _count_by_segment(scored_df).withColumns(
        {
            "share": expr("customers / sum(customers) OVER ()"),
            "size_rank": row_number().over(size_window),
        }
    )


def segments_by_region(scored_df: DataFrame) -> DataFrame:
    """Return each segment's size, share, mean score and mean maximum ticket within each region."""
    return scored_df.groupBy("region", "segmento").agg(
        *named(
            customers="count(*)",
            region_share="count(*) / sum(count(*)) OVER (PARTITION BY region)",
            mean_score="avg(score_credito)",
            mean_ticket_maximo="avg(ticket_maximo)",
        )
    )


def score_bands(scored_df: DataFrame, width: int = 100) -> DataFrame:
    """Compare predicted and observed propensity per score band. The last includes `MAX_SCORE`."""
    band = expr(f"int(least(score_credito, {MAX_SCORE - 1}) DIV {width} * {width})")
    band_starts_df = scored_df.sparkSession.range(0, MAX_SCORE, width, numPartitions=1)
    all_bands_df = band_starts_df.selectExpr("int(id) AS band_start")
    return (
        scored_df.select(band.alias("band_start"), "segmento", "probability", LABEL_COL)
        .unionByName(all_bands_df, allowMissingColumns=True)
        .groupBy("band_start")
        .agg(
            *named(
                customers="count(probability)",
                candidates=count_if(is_candidate()),
                positives=f"count_if({LABEL_COL} = 1)",
                mean_probability="avg(probability)",
                positive_rate=f"avg({LABEL_COL})",
            )
        )
    )


def top_candidates(
    scored_df: DataFrame, limit: int = MAX_LISTED_CANDIDATES
) -> DataFrame:
    """Return the highest-scoring candidates, with their rank in `place`."""
    top_df = (
        scored_df.filter(is_candidate())
        .select(*SCORE_SCHEMA.names)
        .orderBy(*_score_desc_order())
        .limit(limit)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*_score_desc_order())).alias("place"), "*"
    )


def contact_ranks(scored_df: DataFrame) -> DataFrame:
    """Compute each candidate's `overall_rank` and `region_rank`. Scales to any region size."""
    columns = (CUSTOMER_KEY, "region", "segmento", "score_credito")
    with cached(scored_df.filter(is_candidate()).selectExpr(*columns)) as candidates_df:
        overall_df = with_running_totals(
            range_partition(candidates_df, *_score_desc_order())
        )
    ranked_df = overall_df.selectExpr(*columns, "running_rows AS overall_rank")
    regional_df = with_running_totals(
        range_partition(ranked_df, "region", "overall_rank"), by=["region"]
    )
    return regional_df.selectExpr(
        *columns, "overall_rank", "running_rows AS region_rank"
    )


def cumulative_gains(scored_df: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Compute cumulative gains and lift over equally sized buckets, in descending score order."""
    with cached(
        scored_df.selectExpr(CUSTOMER_KEY, "score_credito", LABEL_COL)
    ) as cached_df:
        partial_counts_df = _partial_bucket_counts(cached_df, num_buckets)
    bucket_counts_df = partial_counts_df.groupBy("bucket").agg(
        *named(
            profiles="sum(profiles)",
            positives="sum(positives)",
            min_score="min(score_credito)",
        )
    )
    cumulative_df = bucket_counts_df.selectExpr(
        "*",
        "sum(profiles) OVER (ORDER BY bucket) AS cumulative_profiles",
        "sum(positives) OVER (ORDER BY bucket) AS cumulative_positives",
    )
    capture_rate = safe_divide("cumulative_positives", expr("sum(positives) OVER ()"))
    contact_rate = expr("cumulative_profiles / sum(profiles) OVER ()")
    return cumulative_df.withColumns(
        {"captured": capture_rate, "lift": capture_rate / contact_rate}
    )


def _partial_bucket_counts(scored_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return partial `profiles` and `positives` counts per `bucket`, each for a single score.

    Scores that fall within one bucket are counted from the histogram, which has at most one row per
    score up to `MAX_SCORE`. Only customers whose score spans a bucket boundary are ranked.
    """

    def assign_bucket(rank_expr: str) -> Column:
        return expr(
            f"int(({num_buckets} * (ahead + {rank_expr}) + everyone - 1) DIV everyone)"
        )

    counts_df = scored_df.groupBy("score_credito").agg(
        *named(
            profiles="count(*)",
            positives=f"sum({LABEL_COL})",
            ahead="sum(count(*)) OVER (ORDER BY score_credito DESC) - count(*)",
            everyone="sum(count(*)) OVER ()",
        )
    )
    histogram_df = scored_df.sparkSession.createDataFrame(
        counts_df.toArrow(), counts_df.schema
    )
    spans_boundary = assign_bucket("1") != assign_bucket("profiles")
    boundary_df = histogram_df.filter(spans_boundary).drop("profiles", "positives")
    ties_df = range_partition(
        scored_df.join(broadcast(boundary_df), "score_credito"),
        "score_credito",
        CUSTOMER_KEY,
    )
    ranked_df = with_running_totals(ties_df, by=["score_credito"])
    return (
        histogram_df.filter(~spans_boundary)
        .select(
            assign_bucket("1").alias("bucket"), "score_credito", "profiles", "positives"
        )
        .union(
            ranked_df.select(
                assign_bucket("running_rows"), "score_credito", lit(1), LABEL_COL
            )
        )
    )


def threshold_scenarios(
    scored_df: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Return each segment's size at each threshold, and how many customers would move into it."""
    scenarios_df = scored_df.withColumn(
        "threshold_pct", explode(lit(list(threshold_pcts)))
    ).select(
        "threshold_pct",
        assign_segment(col("probability"), expr("threshold_pct / 100")).alias(
            "segmento"
        ),
        col("segmento").alias("current"),
    )
    all_groups_df = create_small_df(
        scored_df.sparkSession,
        (
            {"threshold_pct": pct, "segmento": name}
            for pct in threshold_pcts
            for name in SEGMENTS
        ),
        "threshold_pct int, segmento string, current string",
    )
    return (
        scenarios_df.unionByName(all_groups_df)
        .groupBy("threshold_pct", "segmento")
        .agg(
            *named(customers="count(current)", moved_in="count_if(current != segmento)")
        )
    )


def campaign_summary(
    scored_df: DataFrame, limit: int = MAX_LISTED_CANDIDATES
) -> DataFrame:
    """Return one row with the segment sizes, conversion rate and first candidates in id order.

    `scored_df` is scanned twice, so it should be cached or materialised. The collected arrays hold
    at most five segment sizes and `limit` candidates.
    """
    candidates_df = scored_df.filter(is_candidate()).orderBy(CUSTOMER_KEY).limit(limit)
    combined_df = _count_by_segment(scored_df).unionByName(
        candidates_df.select(struct(*SCORE_SCHEMA.names).alias("candidate")),
        allowMissingColumns=True,
    )
    sizes_expr = "collect_list(struct(-customers AS place, segmento)) FILTER (WHERE customers > 0)"
    totals_df = combined_df.agg(
        *named(
            total_evaluados="coalesce(sum(customers), 0)",
            sizes=f"sort_array({sizes_expr})",
            candidatos_credito=zeroifnull(
                F.sum(when(is_candidate(), col("customers")))
            ),
            top_candidatos="sort_array(collect_list(candidate))",
        )
    )
    return totals_df.select(*_summary_columns())


def _summary_columns() -> list[Column]:
    distribution = (
        "transform(sizes, s -> struct(s.segmento AS segmento, -s.place AS clientes))"
    )
    return [
        col("total_evaluados"),
        expr(distribution).alias("distribucion_segmentos"),
        col("candidatos_credito"),
        conversion_rate("candidatos_credito", "total_evaluados").alias(
            "tasa_conversion"
        ),
        col("top_candidatos"),
    ]


def batch_summaries(
    scored_df: DataFrame, limit: int = MAX_LISTED_CANDIDATES
) -> DataFrame:
    """Return the `campaign_summary` and `profiles` count per `batch_no`. Batches should be small.

    Rows with a null segment count only towards `profiles`. Batch 1 is reported even if it is empty.
    """
    first_batch_df = scored_df.sparkSession.range(1, 2, numPartitions=1).toDF(
        "batch_no"
    )
    sizes_expr = ", ".join(
        f"struct(-count_if(segmento = '{name}') AS place, '{name}' AS segmento)"
        for name in SEGMENTS
    )
    candidates = sort_array(
        collect_list(when(is_candidate(), struct(*SCORE_SCHEMA.names)))
    )
    aggregations = named(
        profiles=f"count({CUSTOMER_KEY})",
        total_evaluados="count(segmento)",
        sizes=f"sort_array(filter(array({sizes_expr}), size -> size.place < 0))",
        candidatos_credito=count_if(is_candidate()),
        top_candidatos=F.slice(candidates, 1, limit),
    )
    grouped = scored_df.unionByName(first_batch_df, allowMissingColumns=True).groupBy(
        "batch_no"
    )
    return grouped.agg(*aggregations).select(
        "batch_no", "profiles", *_summary_columns()
    )


def backtest(scored_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Aggregate outcomes by cutoff and segment from scored `build_snapshots_with_outcomes` rows."""
    all_groups_df = create_small_df(
        scored_df.sparkSession,
        (
            {"cutoff": cutoff, "segmento": name}
            for cutoff in cutoffs
            for name in SEGMENTS
        ),
        "cutoff date, segmento string",
    )
    aggregations = named(
        customers=f"count({CUSTOMER_KEY})",
        buyers="count_if(bought)",
        card_buyers="count_if(paid_by_card)",
        later_value="double(coalesce(sum(later_cents), 0)) / 100",
        not_yet_prone=f"count_if({LABEL_COL} = 0)",
        became_prone=f"count_if({LABEL_COL} = 0 AND later_label = 1)",
    )
    grouped = scored_df.unionByName(all_groups_df, allowMissingColumns=True).groupBy(
        "cutoff", "segmento"
    )
    return grouped.agg(*aggregations).withColumn(
        "card_rate", safe_divide("card_buyers", "customers")
    )
