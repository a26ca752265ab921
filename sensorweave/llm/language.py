"""Compression-based language identification using one zstandard dictionary per language."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.llm.batches import WorkerSingleton, map_column
from sensorweave.operators.lookups import lookup_rows, lookup_table

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 << 20
EXCERPT_CHARS = 1_024
# Compress in blocks; otherwise a long text mostly matches itself rather than the language's dictionary.
BLOCK_BYTES = 4_096
RESULT_FIELDS = "language string, closest string, score double, margin double"

_LINE_BREAKS_AS_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_IGNORED_CHARS = (string.digits + string.punctuation).encode()


def train_dictionaries(
    docs: DataFrame, *, sample_documents: int = 512, dictionary_bytes: int = 1 << 17
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` value, ordered by descending document count.

    Each dictionary holds up to ``dictionary_bytes`` of excerpts from at most ``sample_documents`` distinct texts.
    Texts are sampled by hash, so the sample is independent of row order and duplicates. Rows with a null
    language or no letters are ignored. Raises an error if the model could exceed ``MAX_MODEL_BYTES``.
    """
    labelled = docs.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).selectExpr(
        "string(lang) AS lang", "text", "xxhash64(text) / pow(2, 64) + 0.5 AS draw"
    )
    # Pre-filter to about twice the sample size to bound the number of texts shuffled.
    cutoff = F.greatest(
        F.min("draw"), 2 * sample_documents / F.approx_count_distinct("draw")
    )
    lang_stats = labelled.groupBy("lang").agg(
        F.count("*").alias("documents"), cutoff.alias("passing")
    )
    languages = lookup_rows(
        lang_stats.orderBy(F.desc("documents"), "lang"),
        MAX_MODEL_BYTES // dictionary_bytes,
    )
    lang_cutoffs = lookup_table(
        docs.sparkSession, languages, "lang string, documents long, passing double"
    )
    lang_window = Window.partitionBy("lang").orderBy("draw", "excerpt")
    sample = (
        labelled.join(F.broadcast(lang_cutoffs), "lang")
        .where("draw <= passing")
        .select("lang", "draw", F.left("text", F.lit(EXCERPT_CHARS)).alias("excerpt"))
        .distinct()
        .withColumn("place", F.row_number().over(lang_window))
        .withColumn("filled", F.sum(F.octet_length("excerpt")).over(lang_window))
        .where(
            f"place <= {sample_documents} AND filled - octet_length(excerpt) < {dictionary_bytes}"
        )
        .groupBy("lang")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, excerpt))).excerpt, ' ') AS content"
            )
        )
        .toArrow()
    )
    content_by_lang = dict(
        zip(sample["lang"].to_pylist(), _normalise_texts(sample["content"]))
    )
    return {row.lang: content_by_lang[row.lang][:dictionary_bytes] for row in languages}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], *, min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language from its full text alone, returning ``doc_id`` and ``RESULT_FIELDS``.

    ``closest`` is the language with the smallest compressed size; ties go to the first one listed.
    ``margin`` is the relative size reduction over the runner-up. ``language`` equals ``closest``, or ``und`` if
    the margin is below ``min_margin``. ``score`` is the closest language's normalised weight, where each extra
    compressed byte halves a language's weight.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``dictionaries`` is empty.
    Returns exactly one row per input row, including duplicates and rows with null ids. Other columns are ignored.
    """
    classifier = WorkerSingleton(
        docs.sparkSession, LanguageClassifier, dict(dictionaries), min_margin
    )
    texts = docs.select("doc_id", "text")
    return map_column(
        texts, "text", lambda batch: classifier.get().classify(batch), RESULT_FIELDS
    )


class LanguageClassifier:
    """Classifies texts using one compressor per language, each loaded with that language's dictionary."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._languages = np.array(list(dictionaries) or [UNDETERMINED], object)
        self._compressors = [
            _build_compressor(content) for content in dictionaries.values()
        ]
        self._min_margin = min_margin

    def classify(self, texts: pa.Array) -> list[np.ndarray]:
        """Classify a batch of texts, returning one array per field in ``RESULT_FIELDS``."""
        closest = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        margin = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self._compressors and has_letter.any():
            sizes = self.compressed_sizes(texts.filter(has_letter))
            sorted_sizes = np.sort(sizes, axis=0)
            closest[has_letter] = self._languages[sizes.argmin(axis=0)]
            score[has_letter] = 1 / np.exp2(sorted_sizes[0] - sizes).sum(axis=0)
            margin[has_letter] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(sizes) > 1 else 1
            )
        return [
            np.where(margin >= self._min_margin, closest, UNDETERMINED),
            closest,
            score,
            margin,
        ]

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes in bytes, with shape (languages, texts)."""
        sizes = np.zeros((len(self._compressors), len(texts)))
        blocks_by_text = [_split_blocks(text) for text in _normalise_texts(texts)]
        for lang_sizes, compressor in zip(sizes, self._compressors):
            lang_sizes[:] = [
                sum(len(compressor.compress(block)) for block in blocks)
                for blocks in blocks_by_text
            ]
        return sizes


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and strip ASCII digits and punctuation, which are common to all languages."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        text.translate(_LINE_BREAKS_AS_SPACES, _IGNORED_CHARS) for text in lowercased
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a level 5 compressor that uses ``content`` as its dictionary.

    Faster levels do not search the dictionary thoroughly enough for short texts, and miss word-length matches.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=BLOCK_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
