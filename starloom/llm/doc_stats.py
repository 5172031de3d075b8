"""Statistics of one document's text, shared by the quality models.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; other white space belongs to words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b".,;:!?"
DIGITS = b"0123456789"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the quality models see: shares that do not depend on the text's length, and the length.
FEATURES = ("symbol_share", "dup_line_share", "repeat_share", "exclaim_share", "upper_share",
            "mark_share", "digit_share", "distinct_share", "top_word_share", "stutter_share",
            "word_length", "log_words")


def repeated_words(ids: np.ndarray, window: int = 3) -> int:
    """Words that lie in a window of ``window`` words found at least twice."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    key = ids[:n]
    for k in range(1, window):
        # Renumbering after each word keeps the combined key within 64 bits.
        _, key = np.unique(key * (int(ids.max()) + 1) + ids[k:k + n], return_inverse=True)
    twice = np.bincount(key)[key] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(window):
        covered[k:k + n] |= twice
    return int(covered.sum())


def document_stats(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of COUNTS and the values of FEATURES; a null text is empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    chars = len(text) - without(WHITE)
    symbols = without(SYMBOLS)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    dup = len(lines) - len(set(lines))
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, n)
    repeat = repeated_words(ids)
    top = int(np.bincount(ids).max()) if n else 0
    w, c = max(n, 1), max(chars, 1)
    return ([n, chars, symbols, dup, repeat],
            [symbols / c, dup / max(len(lines), 1), repeat / w, raw.count(b"!") / c,
             without(UPPER) / c, without(MARKS) / c, without(DIGITS) / c, len(seen) / w,
             top / w, int((ids[1:] == ids[:-1]).sum()) / w, chars / w, float(np.log1p(n))])


def labelled_sample(docs: DataFrame, picked: DataFrame, doc_id: str = "doc_id",
                    text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The features and targets of the documents named in ``picked`` (id, target).

    ``picked`` is a sample whose size the caller bounds; it is broadcast, and
    only its documents' statistics come back to fit a model on.
    """
    @F.pandas_udf("array<double>")
    def features(texts):
        return texts.map(lambda t: document_stats(t)[1])

    ids = picked.toDF("picked_id", "target")
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(ids), F.col("id") == F.col("picked_id"))
            .select("id", features("text").alias("x"), F.col("target").cast("double"))
            .collect())
    rows.sort(key=lambda r: (r.id, r.target, r.x))
    x = np.array([r.x for r in rows], float).reshape(-1, len(FEATURES))
    return x, np.array([r.target for r in rows], float)


def take_by_hash(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, the same ones on every run."""
    order: Column = F.xxhash64(F.lit("sample"), F.col(key))
    return df.orderBy(order, key).limit(rows)
