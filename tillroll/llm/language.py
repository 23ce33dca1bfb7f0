"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter, in any script, maps to a fixed random vector of +1 and -1. An n-gram is encoded as the product
of its letter vectors, each rotated by its position, and a text's profile is the sum of its n-gram vectors. A
language's prototype is the sum of its texts' profiles, so training is one aggregation of small per-task sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tillroll.llm.support.arrays import (
    mix64,
    lengths_to_offsets,
    slices_by_weight,
    concat_ranges,
)
from tillroll.llm.support.documents import (
    byte_lengths,
    chunked_text_udf,
    get_configured_session,
    valid_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# Prototypes are collected and broadcast, so reject label columns with implausibly high cardinality.
MAX_LANGUAGES = 2_000

# Maximum bytes and texts per group. The n-grams of a group are dictionary-encoded together.
_GROUP_BYTES, _GROUP_TEXTS = 1 << 20, 1024

# Number of n-grams and profiles per matrix multiplication, sized to fit the CPU cache.
_GRAMS_AT_ONCE, _PROFILES_AT_ONCE = 128, 48

_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class HypervectorSpace:
    """Hypervector encoding parameters: ``dimensions`` (a multiple of 64), n-gram length and random seed."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or not 0 < self.gram_letters <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, and at least 64 per letter of an n-gram"
            )

    def bundle(
        self, texts: list[str], profile_ids: np.ndarray, num_profiles: int
    ) -> np.ndarray:
        """Sum the texts' n-gram vectors by profile ID, one row per profile. Every profile needs at least one text."""
        vectors, ngram_ids = self._grams(texts)
        # Texts with the same most frequent n-gram tend to share others, so batching them gives a denser matrix.
        top_ngrams = np.zeros(num_profiles, np.int64)
        top_ngrams[profile_ids] = [
            np.bincount(ids, minlength=1).argmax() for ids in ngram_ids
        ]
        order = np.argsort(top_ngrams)
        result = np.empty((num_profiles, self.dimensions), np.int64)
        for batch in np.array_split(order, -(-num_profiles // _PROFILES_AT_ONCE)):
            batch_ngrams = (
                np.concatenate(
                    [ngram_ids[i] for i in np.flatnonzero(profile_ids == row)]
                )
                for row in batch
            )
            counts = np.stack(
                [np.bincount(ids, minlength=len(vectors)) for ids in batch_ngrams]
            )
            result[batch] = _weighted_sums(counts, vectors)
        return result

    def _grams(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return bit-packed vectors for the distinct n-grams, and each text's n-grams as indices into them."""
        alphabet, letters, offsets = _letters(
            texts, padding=max(1, self.gram_letters - 2)
        )
        counts = np.maximum(np.diff(offsets) - self.gram_letters + 1, 0)
        starts = concat_ranges(offsets[:-1], counts)
        keys = np.zeros(
            len(letters) - self.gram_letters + 1 if len(starts) else 0, np.uint64
        )
        for position in range(self.gram_letters):
            keys *= len(alphabet) | 1
            keys += letters[position : position + len(keys)]
        encoded = pa.array(keys[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_ids] = starts

        # A set bit represents -1, so element-wise multiplication is XOR.
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64)
        letter_vectors = mix64(
            mix64(alphabet.astype(np.uint64) + (self.seed + 1 << 32))[:, None] + lanes
        )
        vectors = np.zeros((len(ngram_starts), len(lanes)), np.uint64)
        for position in range(self.gram_letters):
            vectors ^= np.roll(letter_vectors, position, axis=1)[
                letters[ngram_starts + position]
            ]
        return vectors.view(np.uint8), np.split(ngram_ids, np.cumsum(counts)[:-1])


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier with one row of ``prototypes`` per entry in the sorted ``languages``."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray


def train(
    labelled_docs: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Languages whose texts contain no letters are omitted. The sums are integers, so the model does
    not depend on how the input is partitioned.
    """
    get_configured_session(labelled_docs)
    training_docs = labelled_docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), valid_text()
    )
    if training_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for group in (
            batch[rows] for batch in batches for rows in _groups(batch["text"])
        ):
            labels = group["lang"].dictionary_encode()
            sums = space.bundle(
                group["text"].to_pylist(),
                labels.indices.to_numpy(),
                len(labels.dictionary),
            )
            for language, profile in zip(labels.dictionary.to_pylist(), sums):
                totals[language] = totals.get(language, 0) + profile
        for language, profile in totals.items():
            yield pa.record_batch({"lang": [language], "profile": [profile]})

    partial_sums = training_docs.mapInArrow(
        aggregate_partition, "lang string, profile array<long>"
    ).select("lang", posexplode("profile"))
    summed = (
        partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total")).toArrow()
    )
    summed = summed.sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = summed["total"].to_numpy().reshape(-1, space.dimensions)
    nonzero = np.flatnonzero(prototypes.any(axis=1))
    return LanguageModel(
        space,
        tuple(summed["lang"].take(nonzero * space.dimensions).to_pylist()),
        prototypes[nonzero],
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language of the prototype nearest to the full text, and ``score``, their cosine similarity.

    Only the text is read. Negative similarities are clipped to 0, and ties are broken alphabetically.
    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is empty.
    """
    space = model.space
    labels = [*model.languages, UNDETERMINED]
    prototypes = get_configured_session(docs).sparkContext.broadcast(
        _normalize_rows(model.prototypes)
    )

    def classify_group(texts: list[str]) -> pa.Array:
        profiles = space.bundle(texts, np.arange(len(texts)), len(texts))
        fallback = np.where(profiles.any(axis=1), -np.inf, np.inf)
        cosines = _normalize_rows(profiles) @ prototypes.value.T
        predictions = pa.array(labels).take(
            np.column_stack([cosines, fallback]).argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, cosines.max(axis=1, initial=0).round(9)],
            ["lang_pred", "score"],
        )

    def classify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [classify_group(texts[rows].to_pylist()) for rows in _groups(texts)]
        )

    return with_struct_fields(
        docs, chunked_text_udf(classify, "lang_pred string, score double")(valid_text())
    )


def _weighted_sums(counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the vectors weighted by each row of ``counts``, using a float type that represents the integers exactly."""
    totals = counts.sum(axis=1)
    used = np.flatnonzero(counts.any(axis=0))
    dtype = np.float32 if totals.max() < 1 << 24 else np.float64
    weights = counts[:, used].astype(dtype)
    negatives = np.zeros((len(counts), 8 * vectors.shape[1]), dtype)
    for start in range(0, len(used), _GRAMS_AT_ONCE):
        batch = slice(start, start + _GRAMS_AT_ONCE)
        negatives += weights[:, batch] @ np.unpackbits(
            vectors[used[batch]], axis=1
        ).astype(dtype)
    return totals[:, None] - 2 * negatives.astype(np.int64)


def _groups(texts: pa.Array) -> Iterator[slice]:
    return slices_by_weight(
        np.maximum(byte_lengths(texts), _GROUP_BYTES // _GROUP_TEXTS), _GROUP_BYTES
    )


def _letters(
    texts: list[str], padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet of code points, and the normalized texts as a ragged array of indices into it.

    Letters are lowercased and runs of other characters collapse to one space. Each text has ``padding`` leading
    spaces and one trailing space, so a single letter still yields an n-gram. Texts with no letters become empty.
    """
    code_points = np.frombuffer(
        "".join(f"{' ' * padding}{text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(np.array([padding + len(text) + 1 for text in texts]))
    present = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE_CODE_POINT
        for char in map(chr, present)
    ]
    alphabet_index = np.zeros(present[-1] + 1, np.uint32)
    alphabet, alphabet_index[present] = np.unique(normalized, return_inverse=True)
    letters = alphabet_index[code_points]
    is_letter = letters > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    nonempty_starts = offsets[:-1][np.logical_or.reduceat(is_letter, offsets[:-1])]
    keep_mask[nonempty_starts[:, None] + np.arange(padding)] = True
    keep_indices = np.flatnonzero(keep_mask)
    return alphabet, letters[keep_indices], np.searchsorted(keep_indices, offsets)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
