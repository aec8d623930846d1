"""Default data mixture and sharding for the training corpus. Callers can override the levels and shard count."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from lendlake.llm.mixing import Level

SHARDS = 40
MAX_EPOCHS = 2.0

# Sources in the two curated domains. All other sources map to the "web" domain.
CURATED_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "science": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    curated_cases = (
        when(col("source").isin(*sources), name)
        for name, sources in CURATED_SOURCES.items()
    )
    return coalesce(*curated_cases, lit("web"))


def build_mix_levels() -> list[Level]:
    """Build the default hierarchy: weighted domains, then weighted languages, then equally weighted sources."""
    return [
        Level(domain(), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]
