"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Doc = tuple[int | None, str | None]

_SYLLABLES = "ba ke di lo mu ren sal té ño ür the an".split()

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = "key row digest size shard slot ids words seed place point count n_words kept score _salt".split()

tricky_texts = strategies.lists(
    strategies.sampled_from(
        [
            *"ab.,'1 \n\t",
            "  ",
            " the",
            "'s",
            *"éÁà×÷",
            "\x1c",
            "\x85",
            "\xa0",
            " ",
            " ",
            " ",
            "　",
        ]
        + [" ", "\N{LOWER ONE EIGHTH BLOCK}", "中", "🙂", "\0", "<|endoftext|>", "<s>"]
    ),
    max_size=25,
).map("".join)


def random_text(seed: int | str, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"edit{pos}x{suffix}"
    return " ".join(words)


def edge_case_docs() -> list[Doc]:
    """Return documents with nulls, empty and very long texts, non-Latin scripts, special tokens, and duplicate rows and ids."""
    base_text = random_text(1, 80)
    return [
        (1, base_text),
        (1, base_text),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (5, "x"),
        (6, "中文没有空格。" * 30 + "🙂 naïve\r\nÜBER  two  spaces "),
        (7, "before <|endoftext|> after <s> \0 it's 12,5. "),
        (8, random_text(2, 60_000)),
        (9, "a" * 20_000),
        (10, "same " * 5_000),
        (11, random_text(3, 70)),
        (11, random_text(4, 70)),
        (None, random_text(5, 70)),
        (None, None),
        (-(2**62), random_text(6, 70)),
        (2**62, base_text),
    ]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return spark.createDataFrame(list(docs), "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(f"own {name}") for name in CLASHING_NAMES}
    return df.withColumns(
        extra_columns
        | {"a.b": lit(None).cast("int"), "tags": create_map(lit("k"), lit(1))}
    )


def assert_extra_columns_preserved(
    result: DataFrame, replaced: Iterable[str] = ()
) -> None:
    names = [name for name in CLASHING_NAMES if name not in replaced]
    assert len(set(result.columns)) == len(result.columns) and {"a.b", "tags"} <= set(
        result.columns
    )
    assert {tuple(row) for row in result.select(*names).collect()} == {
        tuple(f"own {name}" for name in names)
    }


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list | bytes, length: int) -> list:
    items = tuple(items) if isinstance(items, list) else items
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def positions_to_spans(positions: Iterable[int]) -> tuple[tuple[int, int], ...]:
    positions = set(positions)
    starts, inclusive_ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return tuple((start, end + 1) for start, end in zip(starts, inclusive_ends))


def repeated_positions(words: list[str], ngram_size: int) -> set[int]:
    ngrams = sliding_windows(words, ngram_size)
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def reference_similarity_clusters(
    docs: list[Doc], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` using all-pairs Jaccard similarity."""
    doc_words = [
        split_words((text or "").encode().lower().decode()) for _, text in docs
    ]
    shingle_sets = [
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
        for words in doc_words
    ]
    components = [{idx} for idx in range(len(docs))]
    degrees = Counter()
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = 100 * min(len(left), len(right)) >= threshold_pct * max(
                len(left), len(right)
            ) and len(left & right)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                degrees.update((i, j))
                if components[i] is not components[j]:
                    for idx in (merged := components[i] | components[j]):
                        components[idx] = merged
    component_ids = [
        min((docs[idx][0] for idx in members if docs[idx][0] is not None), default=None)
        for members in components
    ]
    return [
        (docs[idx][0], len(shingle_sets[idx]), component_ids[idx], degrees[idx])
        for idx in range(len(docs))
    ]


def reference_substring_dedup(docs: list[Doc], window_size: int = 50) -> list[tuple]:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes`` by indexing every byte window."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in encoded if doc[0] is not None):
        for window in sliding_windows(data, window_size):
            first_doc_ids.setdefault(window, doc_id)
    rows = []
    for doc_id, data in encoded:
        windows = [] if doc_id is None else sliding_windows(data, window_size)
        duplicate_starts = [
            offset
            for offset, window in enumerate(windows)
            if first_doc_ids[window] < doc_id
        ]
        removed = {
            pos
            for start, end in positions_to_spans(duplicate_starts)
            for pos in range(start, end + window_size - 1)
        }
        rows.append(
            (
                doc_id,
                len(data),
                len(removed),
                positions_to_spans(removed),
                bytes(b for offset, b in enumerate(data) if offset not in removed),
            )
        )
    return rows


def reference_contamination(docs: list[Doc], items: list[Doc]) -> list[tuple]:
    """Return ``doc_id``, ``contaminated``, ``item_ids``, ``n_overlap_words`` and ``overlap_spans`` for the default seeds.

    A 13-word window with two substitutions still contains an exact 4-gram, so only those alignments need checking.
    """
    item_words = [re.findall(r"[^\W_]+", (text or "").lower()) for _, text in items]
    ngram_index = defaultdict(list)
    for item_idx, words in enumerate(item_words):
        for item_pos, ngram in enumerate(
            sliding_windows(words, 4) if len(words) >= 8 else []
        ):
            ngram_index[ngram].append((item_idx, item_pos))
    rows = []
    for doc_id, text in docs:
        doc_words, overlap_positions, matched_ids = (
            re.findall(r"[^\W_]+", (text or "").lower()),
            set(),
            set(),
        )
        alignments = {
            (i, doc_pos - item_pos)
            for doc_pos, doc_ngram in enumerate(sliding_windows(doc_words, 4))
            for i, item_pos in ngram_index.get(doc_ngram, ())
        }
        for item_idx, offset in alignments:
            window_size = min(13, len(item_words[item_idx]))
            for start, item_window in enumerate(
                sliding_windows(item_words[item_idx], window_size), offset
            ):
                mismatches = sum(
                    a != b
                    for a, b in zip(doc_words[start : start + window_size], item_window)
                )
                if 0 <= start <= len(doc_words) - window_size and mismatches <= (
                    2 if window_size == 13 else 0
                ):
                    overlap_positions.update(range(start, start + window_size))
                    matched_ids.add(items[item_idx][0])
        rows.append(
            (
                doc_id,
                bool(overlap_positions),
                sorted(matched_ids - {None}),
                len(overlap_positions),
                positions_to_spans(overlap_positions),
            )
        )
    return rows
