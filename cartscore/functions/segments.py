"""Business rules that map a probability to a score, a segment and a reason."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, map_from_arrays, when

# A false negative costs more than a false positive, so the threshold is below 0.5.
THRESHOLD = 0.3
MAX_SCORE = 1000

# Thresholds for the segmentation rules.
MAX_NEGATIVE_REVIEWS = 3
PREMIUM_INSTALLMENTS = 10
FOLLOW_UP_ORDERS = 3
FOLLOW_UP_PROBABILITY = 0.15

# The five segments and their published reasons.
SEGMENT_REASONS = {
    "REVISAR": "Alta propensión pero historial de insatisfacción",
    "PREMIUM": "Alta propensión y experiencia con crédito a largo plazo",
    "CANDIDATO": "Perfil con alta propensión a crédito",
    "POTENCIAL": "Baja propensión actual pero cliente recurrente — seguimiento recomendado",
    "NO_CANDIDATO": "Sin señales suficientes de propensión a crédito",
}
SEGMENTS = tuple(SEGMENT_REASONS)

# Segments targeted by credit campaigns.
CANDIDATE_SEGMENTS = ("CANDIDATO", "PREMIUM")


def credit_score(probability: Column) -> Column:
    """Scale the unrounded probability to the published score of 0 to 1000, rounding down."""
    return (probability * MAX_SCORE).cast("int")


def assign_segment(
    probability: Column, threshold: Column | float = THRESHOLD
) -> Column:
    """Assign a segment based on a profile's probability and measures."""
    is_high_propensity = probability >= threshold
    is_dissatisfied = col("reviews_negativas") > MAX_NEGATIVE_REVIEWS
    has_long_term_credit = col("cuotas_maximas_historico") >= PREMIUM_INSTALLMENTS
    is_repeat_customer = col("total_ordenes") >= FOLLOW_UP_ORDERS
    return (
        when(is_high_propensity & is_dissatisfied, "REVISAR")
        .when(is_high_propensity & has_long_term_credit, "PREMIUM")
        .when(is_high_propensity, "CANDIDATO")
        .when(is_repeat_customer & (probability > FOLLOW_UP_PROBABILITY), "POTENCIAL")
        .otherwise("NO_CANDIDATO")
    )


def segment_reason(segment_name: Column) -> Column:
    """Look up the published reason for a segment."""
    reasons = map_from_arrays(lit(list(SEGMENTS)), lit(list(SEGMENT_REASONS.values())))
    return reasons[segment_name]


def is_candidate() -> Column:
    """Return whether a scored row belongs to a segment targeted by campaigns."""
    return col("segmento").isin(*CANDIDATE_SEGMENTS)


def conversion_rate(candidate_count: str, evaluated_count: str) -> Column:
    """Compute candidates per evaluated profile, rounded half up to 4 places by integer division."""
    divisor = f"greatest({evaluated_count}, 1)"
    return expr(
        f"((20000 * {candidate_count} + {divisor}) DIV (2 * {divisor})) / 10000"
    )
