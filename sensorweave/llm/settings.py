"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorweave.llm.mixing import MixtureLevel, MixtureConfig

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# The curated sources by domain. Every other source is general web text.
CURATED_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
}

TRAINING_MIX = MixtureConfig(
    levels=[
        MixtureLevel("domain", {"web": 0.45, "news": 0.3, "books": 0.25}),
        MixtureLevel(
            "lang", {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}, default=0.02
        ),
        MixtureLevel("source"),
    ],
    share=0.8,
    max_epochs=2,
    seed=17,
)


def domain_of(source_col: str) -> Column:
    """Map the source in ``source_col`` to its domain, defaulting to ``web``."""
    curated_cases = (
        F.when(F.col(source_col).isin(sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return F.coalesce(*curated_cases, F.lit("web"))
