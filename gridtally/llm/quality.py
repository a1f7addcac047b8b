"""Rule-based quality filtering on simple text metrics, with cutoffs calibrated per stratum."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import RaggedArray, find_runs
from gridtally.llm.cutoffs import RiskLimit, calibrate_cutoffs
from gridtally.llm.frames import AliasedTable, Columns, to_byte_strings, apply_arrow_udf
from gridtally.llm.words import hash_word_windows, hash_words
from gridtally.operators.skew import join_lookup

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Thresholds for the base rules, which apply to every stratum and are not calibrated.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_REPEAT_NGRAM_SIZE = 3
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns, computed over each full text, and ``base_failed``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in trigrams that occur more than once. A text fails the base
    rules if it is too short or too repetitive. Null text is treated as empty.
    """
    aliased = AliasedTable(docs)
    schema = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    metrics_df = aliased.rows.select(
        "*", apply_arrow_udf(_compute_metrics, schema, aliased.text)
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return aliased.restore(
        metrics_df, *QUALITY_METRICS, base_failed=F.expr(failed_expr)
    )


def fit_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Calibrate cutoffs on the metrics of labelled documents that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality``, which is 1 for good and 0 for bad. Null ids and
    qualities are ignored, conflicting labels resolve to good, and duplicate rows count once. Null
    is treated as its own stratum. Without labels, no cutoffs are returned.
    """
    docs = AliasedTable(metrics_df)
    aliased_labels = AliasedTable(labels)
    grouped_labels = aliased_labels.rows.groupBy(aliased_labels.doc_id.alias("doc_id"))
    doc_labels = grouped_labels.agg(
        F.max(aliased_labels["quality"].cast("int") == 1).alias("good")
    )
    valid_docs = docs.rows.where(~docs["base_failed"]).select(
        docs.doc_id.alias("doc_id"),
        _stratum_key(docs[stratum]).alias("stratum"),
        *(docs[name].alias(name) for name in QUALITY_METRICS),
    )
    return calibrate_cutoffs(
        valid_docs.join(doc_labels, "doc_id").distinct(),
        _build_quality_signals(),
        limit,
    )


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``kept`` and ``failed_rule``, the name of the first rule that rejects the document.

    In a stratum without cutoffs only the base rules apply.
    """
    docs = AliasedTable(metrics_df)
    columns = {name: docs[name] for name in QUALITY_METRICS} | {
        "stratum": _stratum_key(docs[stratum])
    }
    joined = join_lookup(docs.rows.withColumns(columns), cutoffs, "stratum", "left")
    failed_rule = F.coalesce(
        F.when(docs["base_failed"], "base"),
        *(
            F.when(signal >= F.col("cutoffs")[name], name)
            for name, signal in _build_quality_signals().items()
        ),
    )
    return docs.restore(joined, kept=failed_rule.isNull(), failed_rule=failed_rule)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the rows that pass the base rules and the cutoffs fitted on these documents' labels.

    Each row is evaluated on its own text and stratum, so null ids, duplicate ids and duplicate rows
    need no special handling. Null and empty texts are dropped. Empty input produces empty output.
    """
    aliased = AliasedTable(docs)
    input_columns = {
        "doc_id": aliased.doc_id,
        "text": aliased.text,
        "stratum": aliased[stratum],
    }
    metrics_df = add_quality_metrics(aliased.rows.withColumns(input_columns))
    flagged = apply_cutoffs(
        metrics_df, fit_cutoffs(metrics_df, labels, "stratum", limit), "stratum"
    )
    return aliased.restore(flagged.where("kept"))


def _build_quality_signals() -> dict[str, Column]:
    """Return the signal expression for each calibrated rule. Higher values mean lower quality."""
    return {
        "symbols": F.try_divide("n_symbols", "n_words"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        "long_words": F.try_divide("word_chars", "n_words"),
        "repeated_lines": F.try_divide(F.col("n_dup_lines") * 100, "n_words"),
        "short_words": F.try_divide(F.col("n_words") * 100, "word_chars"),
    }


def _stratum_key(value: Column) -> Column:
    """Return a non-null string join key that is distinct for each value, including null."""
    return F.to_json(F.array(value))


def _compute_metrics(texts: pa.Array) -> Columns:
    words = hash_words(RaggedArray.of_bytes(texts))
    strings = to_byte_strings(texts)
    return {
        "n_words": words.lengths,
        "word_chars": [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in strings
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in strings
        ],
        "n_dup_lines": list(map(_count_repeated_lines, strings)),
        "n_repeat_words": words.where(_mark_repeated_ngram_words(words)).lengths,
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _mark_repeated_ngram_words(words: RaggedArray) -> np.ndarray:
    hashes, is_complete = hash_word_windows(words, _REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(is_complete)
    keys = (hashes + words.owners.view(np.uint64))[starts]
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    in_repeated_ngram = np.zeros(len(hashes), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return in_repeated_ngram
