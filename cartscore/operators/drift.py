"""Weekly drift of requests from stored profiles, measured by the population stability index (PSI)."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    ln,
    map_values,
    map_zip_with,
    sort_array,
)

from cartscore.functions.columns import named
from cartscore.models.checkpoint import Checkpoint
from cartscore.operators.ordering import range_partition, with_running_totals
from cartscore.operators.scoring import score_complete_profiles
from cartscore.schemas import MEASURES
from cartscore.session import create_small_df

BINS = 10
DRIFT_THRESHOLD = 0.25

# Lower bound on bin proportions, which keeps the PSI finite when a bin is empty.
_MIN_BIN_PROPORTION = 0.0001


def weekly_drift(
    profiles: DataFrame, requests: DataFrame, checkpoint: Checkpoint
) -> DataFrame:
    """Compute the `psi` of every measure, the score and the region per week of accepted requests.

    Numeric variables are binned at the exact deciles of the scorable profiles; each region is a bin.
    Both inputs are scored once and only counts are shuffled. No scorable profiles means no output.
    """
    counts = (
        _unpivot_variables(profiles, checkpoint).groupBy("variable", "value").count()
    )
    ranked = with_running_totals(
        range_partition(counts, "variable", "value"), ["count"], ["variable"]
    )
    edges = broadcast(_compute_bin_edges(ranked))

    week = expr("date_sub(date(sent_at), weekday(date(sent_at)))")
    observed = _unpivot_variables(
        requests.withColumn("week_start", week), checkpoint, "week_start"
    )
    weekly_histograms = _build_histograms(
        observed.withColumn("count", lit(1)), edges, "week_start"
    )
    baseline = _build_histograms(ranked, edges).toDF(
        "variable", "usual_bins", "usual_total"
    )

    def psi_term(_: Column, baseline_count: Column, observed_count: Column) -> Column:
        expected = greatest(
            baseline_count / col("usual_total"), lit(_MIN_BIN_PROPORTION)
        )
        actual = greatest(observed_count / col("total"), lit(_MIN_BIN_PROPORTION))
        return (actual - expected) * ln(actual / expected)

    terms = sort_array(map_values(map_zip_with("usual_bins", "bins", psi_term)))
    psi = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    return (
        weekly_histograms.join(broadcast(baseline), "variable")
        .select("week_start", "variable", *named(requests="total", psi=psi))
        .withColumn("drifted", col("psi") > DRIFT_THRESHOLD)
    )


def _unpivot_variables(
    df: DataFrame, checkpoint: Checkpoint, *id_cols: str
) -> DataFrame:
    """Unpivot scorable rows to (`variable`, `value`) pairs, representing regions by their code."""
    variables = {name: f"double({name})" for name in (*MEASURES, "score_credito")}
    variables["region"] = checkpoint.space.region_code().cast("double")
    wide = score_complete_profiles(df, checkpoint).select(*id_cols, *named(**variables))
    return wide.unpivot(list(id_cols), list(variables), "variable", "value")


def _compute_bin_edges(ranked: DataFrame) -> DataFrame:
    """Compute equal-frequency bin edges for each variable."""
    edges_up_to = f"least({BINS} * running_count DIV all_count, {BINS - 1})"
    edges_before = f"{BINS} * (running_count - count) DIV all_count"
    edge_counts = ranked.selectExpr(
        "variable", "value", f"{edges_up_to} - {edges_before} AS edges_held"
    )
    edges = defaultdict(list)
    for variable, value, num_edges in edge_counts.filter("edges_held > 0").collect():
        edges[variable] += [value] * num_edges
    records = (
        {"variable": variable, "edges": values} for variable, values in edges.items()
    )
    return create_small_df(
        ranked.sparkSession, records, "variable string, edges array<double>"
    )


def _build_histograms(values: DataFrame, edges: DataFrame, *by: str) -> DataFrame:
    bin_index = (
        "if(variable = 'region', int(value), size(filter(edges, edge -> edge < value)))"
    )
    return (
        values.join(edges, "variable")
        .groupBy("variable", *by, expr(bin_index).alias("bin_no"))
        .agg(F.sum("count").alias("n"))
        .groupBy("variable", *by)
        .agg(
            *named(
                bins="map_from_entries(collect_list(struct(bin_no, n)))", total="sum(n)"
            )
        )
    )
