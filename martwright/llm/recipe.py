"""Corpus preparation settings shared by the queries and the pipeline."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from martwright.llm.mixing import MixtureLevel
from martwright.llm.url_filter import UrlRule

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_REPEAT_BYTES = 400
NUM_SHARDS = 8

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Spark config that holds the secret key for PII surrogates. The fallback key is public and only suitable for testing.
SURROGATE_KEY_SETTING = "spark.martwright.surrogates.secret"
TRIAL_SURROGATE_KEY = "trial"

# Curated sources by domain. All other sources are web crawls.
DOMAIN_SOURCES = {
    "news": ("src8", "src9", "src10", "src11"),
    "books": ("src12", "src13", "src14", "src15"),
    "science": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "news": 0.15, "books": 0.2, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02
# Mixture size as a fraction of the corpus token count, and the maximum number of passes over a low-resource source.
MIXTURE_SCALE = 0.8
MAX_EPOCHS = 2


def is_held_out() -> Column:
    """Flag documents in the 25% holdout set, whose labels must not be used for training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def source_domain() -> Column:
    """Map a document's ``source`` to its domain."""
    curated_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*curated_cases, lit("web"))


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the mixture hierarchy: weighted domains, then weighted languages, then equally weighted sources."""
    return [
        MixtureLevel(source_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
