"""Format-preserving pseudonymisation of PII, which keeps texts natural and values linkable.

Each validated value is replaced using a keyed Feistel permutation over its format. The mapping is
one-to-one and deterministic across documents and runs. It needs no lookup table, so the job is a
single stateless scan with no shuffle.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.sql_text import unique_column_name
from tocsin.llm.feistel import Permutation
from tocsin.llm.pii_formats import FORMATS
from tocsin.llm.tasks import Columns, with_text_annotations

_MIN_KEY_BYTES = 16
# A PII value never spans lines and contains one of these characters, which most prose lines lack.
_PREFILTER_PATTERN = "[0-9@]"
_CANDIDATE_LINE_PATTERN = re.compile(
    rf"^[^\n0-9@]*{_PREFILTER_PATTERN}.*", re.MULTILINE
)
_PII_PATTERN = re.compile("|".join(pattern for pattern, _ in FORMATS.values()))


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``pii_spans`` with the kind and offsets of each value.

    Detects payment cards and IBANs with a valid checksum, valid US social security numbers, phone
    numbers, IP and MAC addresses, dates from 1900 to 2099 (numeric or with an English month name),
    email addresses, and secrets that follow a keyword such as "token" or have a well-known access
    key prefix. Secrets and keys of any length are replaced in full, in chunks of at most 512
    characters; identical chunks get identical replacements. Values that fail validation are left
    unchanged. Names and street addresses are not detected.

    Pseudonyms preserve length, so spans (zero-based code point offsets, end exclusive) apply to
    both the input and output text. Every row is returned; null text stays null and has no spans.
    This is not anonymisation: anyone with ``key`` can :func:`restore` the original values.
    """
    return _rewrite(docs, key, 1)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Undo :func:`pseudonymise` with the same key."""
    return _rewrite(docs, key, -1)


def _rewrite(docs: DataFrame, key: bytes, steps: int) -> DataFrame:
    if len(key) < _MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {_MIN_KEY_BYTES} bytes")
    candidate_col = unique_column_name("_suspect", docs.columns)
    may_contain_pii = F.col("text").rlike(_PREFILTER_PATTERN)
    schema = f"{candidate_col} string, pii_spans array<struct<kind: string, start: long, end: long>>"
    candidates = docs.withColumn(candidate_col, F.when(may_contain_pii, F.col("text")))
    rewritten = with_text_annotations(
        candidates, partial(_rewrite_texts, key, steps), schema, candidate_col
    )
    return rewritten.withColumn("text", F.coalesce(candidate_col, "text")).drop(
        candidate_col
    )


def _rewrite_texts(key: bytes, steps: int, texts: pa.Array) -> Columns:
    return list(zip(*(rewrite_text(text, key, steps) for text in texts.to_pylist())))


def rewrite_text(text: str, key: bytes, steps: int) -> tuple[str | None, list[tuple]]:
    """Permute each PII value by ``steps``; return the text (None if it has no PII) and spans."""
    parts, spans, last_end = [], [], 0
    for line in _CANDIDATE_LINE_PATTERN.finditer(text):
        position = line.start()
        while match := _PII_PATTERN.search(text, position, line.end()):
            kind = match.lastgroup
            pseudonym = FORMATS[kind][1](match[kind], partial(_shift, key, kind, steps))
            if pseudonym is None:
                # A valid value may start inside an invalid one.
                position = match.start() + 1
                continue
            parts += [text[last_end : match.start(kind)], pseudonym]
            spans.append((kind, *match.span(kind)))
            position = last_end = match.end(kind)
    return "".join([*parts, text[last_end:]]) if spans else None, spans


def _shift(key: bytes, kind: str, steps: int, number: int, size: int) -> int:
    return Permutation(key, kind, size).step(number, steps)
