"""Brazil's macro-regions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

UNKNOWN_REGION = "Desconocido"

# The state codes of each macro-region.
REGION_STATES = {
    "Norte": ("AM", "RR", "AP", "PA", "TO", "RO", "AC"),
    "Nordeste": ("MA", "PI", "CE", "RN", "PE", "PB", "SE", "AL", "BA"),
    "Centro-Oeste": ("MT", "MS", "GO", "DF"),
    "Sudeste": ("SP", "RJ", "MG", "ES"),
    "Sul": ("PR", "SC", "RS"),
}

REGIONS = sorted([*REGION_STATES, UNKNOWN_REGION])


def state_to_region_index(state: Column) -> Column:
    """Map a state code to its region's index in `REGIONS`. Codes must match exactly."""
    matches = [
        when(state.isin(*states), REGIONS.index(region))
        for region, states in REGION_STATES.items()
    ]
    return coalesce(*matches, lit(REGIONS.index(UNKNOWN_REGION)))


def region_index_to_name(index: Column) -> Column:
    """Look up a region name by its index in `REGIONS`."""
    return get(lit(REGIONS), index)


def state_to_region(state: Column) -> Column:
    """Map a state code to its region, or to `UNKNOWN_REGION` if null or unrecognised."""
    return region_index_to_name(state_to_region_index(state))


def region_or_unknown() -> Column:
    """Return the `region` column with nulls replaced by `UNKNOWN_REGION`."""
    return coalesce("region", lit(UNKNOWN_REGION))
