import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm.cutoffs import RiskLimit, calibrate_cutoffs, max_tolerated_rejections
from gridtally.llm.quality import (
    QUALITY_METRICS,
    apply_cutoffs,
    drop_low_quality,
    fit_cutoffs,
    add_quality_metrics,
)
from gridtally.llm.queries import evaluate_document_quality
from gridtally.llm.tables import read_corpus_table
from gridtally.sources.generated import from_rows
from tests.llm import corpora

LABELS_SCHEMA = "doc_id bigint, quality int"


def brute_force_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark, sample_tables):
    edge_cases = [
        "a a a a",
        "a b",
        "a b c\na b c\n\n\n a b c",
        "a\0 a a\0",
        "x" * 99,
        "é#\v<😀>\x1c",
    ]
    rows = [
        *corpora.make_edge_case_documents(),
        *enumerate(edge_cases),
        *corpora.read_sample_documents(sample_tables),
    ]
    docs = corpora.with_clashing_columns(corpora.documents(spark, rows), "n_words")
    metrics_df = add_quality_metrics(docs)
    corpora.assert_preserves_clashing_columns(metrics_df)
    results = metrics_df.select("text", *QUALITY_METRICS, "base_failed").collect()
    assert len(results) == len(rows)
    for text, *metrics in results:
        assert tuple(metrics) == brute_force_metrics(text)


@pytest.mark.parametrize("n", [0, 1, 58, 59, 300, 2_000])
def test_max_tolerated_rejections_matches_exact_binomial(n):
    rate = alpha = Fraction(1, 20)
    pmf = [
        math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n // 10 + 1)
    ]
    assert max_tolerated_rejections(n, 0.05, 0.05) == sum(np.cumsum(pmf) <= alpha) - 1


def test_more_rules_and_strata_need_a_larger_holdout():
    limit = RiskLimit(false_rejection=0.05, confidence=0.95)
    assert limit.allowance(58, n_rules=5, n_strata=1) == (0, 0)
    assert limit.allowance(59, n_rules=5, n_strata=1) == (1, 0)
    assert limit.allowance(59, n_rules=5, n_strata=4) == (0, 0)
    assert limit.allowance(597, n_rules=5, n_strata=4) == (5, 0)


def test_risk_limit_holds_per_stratum_when_classes_are_indistinguishable(spark):
    rng = np.random.default_rng(0)
    rows = [
        (str(scale), is_good, *(scale * rng.random(2)).tolist())
        for scale in range(1, 21)
        for is_good in [True] * 1_000 + [False] * 500
    ]
    holdout_df = from_rows(
        spark, rows, "stratum string, good boolean, x double, y double"
    )
    limit = RiskLimit(false_rejection=0.1)
    cutoff_rows = calibrate_cutoffs(
        holdout_df, {"x": F.col("x"), "y": F.col("y")}, limit
    ).collect()
    risks = [
        1 - cutoffs["x"] * cutoffs["y"] / int(scale) ** 2
        for scale, cutoffs in cutoff_rows
    ]
    assert len(risks) == 20
    assert 0.02 < min(risks) and max(risks) <= 0.1


def test_cutoffs_apply_only_to_strata_with_enough_labels(spark):
    def make_noisy_text(seed):
        return corpora.make_random_text(seed, 60).replace(" ", "### ")

    rows, labels = [], [(None, 0), (7, None), (8, 0), (8, 1), (9, 1)]
    for base_id, lang, n_good in [
        (0, "en", 100),
        (1_000, None, 100),
        (2_000, "rare", 10),
    ]:
        rows += [
            (base_id + n, corpora.make_random_text(base_id + n, 60), lang)
            for n in range(n_good)
        ]
        rows += [
            (base_id + 500, make_noisy_text(base_id), lang),
            (base_id + 501, make_noisy_text(base_id + 1), lang),
        ]
        labels += [(base_id + n, 1) for n in range(n_good)] + [(base_id + 500, 0)]
    ampersand_row = (None, corpora.make_random_text(-1, 60) + " & co", "en")
    rows += [
        ampersand_row,
        ampersand_row,
        (3_000, None, "en"),
        (3_001, "", None),
        (3_002, "a " * 99, "en"),
    ]
    docs = corpora.with_clashing_columns(
        from_rows(spark, rows, "doc_id bigint, text string, lang string"),
        "kept",
        "n_words",
    )

    filtered_df = drop_low_quality(docs, from_rows(spark, labels, LABELS_SCHEMA))

    assert filtered_df.columns == docs.columns
    dropped_ids = Counter(row[0] for row in rows) - Counter(
        row[0] for row in filtered_df.collect()
    )
    assert set(dropped_ids) == {500, 501, 1_500, 1_501, 3_000, 3_001, 3_002}


@pytest.mark.parametrize("bad_labels", [[], [(1_000, 0)]])
def test_calibrated_rules_reject_defect_types_absent_from_labels(spark, bad_labels):
    good_texts = [corpora.make_random_text(n, 60) for n in range(500)]
    words = corpora.make_random_text(-1, 60).split()
    # One synthetic low-quality text per rule.
    bad_texts = {
        "symbols": "### ".join(words),
        "repeated_words": " ".join(words + words[:10]),
        "long_words": " ".join(word * 9 for word in words),
        "repeated_lines": "\nmenu\n".join(word[:3] for word in words[:5] + [""])
        + good_texts[0],
        "short_words": " ".join(word[-2:] for word in words),
    }
    rows = [*enumerate(good_texts), *enumerate(bad_texts.values(), 1_000)]
    metrics_df = add_quality_metrics(
        corpora.documents(spark, rows).withColumn("lang", F.lit("en"))
    )
    labels_df = from_rows(
        spark, [(n, 1) for n in range(len(good_texts))] + bad_labels, LABELS_SCHEMA
    )

    rejected_df = apply_cutoffs(metrics_df, fit_cutoffs(metrics_df, labels_df)).where(
        "NOT kept"
    )

    assert dict(rejected_df.select("doc_id", "failed_rule").collect()) == dict(
        enumerate(bad_texts, 1_000)
    )


def test_empty_tables(spark):
    docs = from_rows(spark, [], "doc_id bigint, text string, lang string")
    assert drop_low_quality(docs, from_rows(spark, [], LABELS_SCHEMA)).collect() == []


def test_quality_predictions_agree_with_sample_labels(spark, sample_tables):
    predictions_df = evaluate_document_quality(spark, sample_tables).where(
        "n_words >= 50"
    )
    labeled_df = predictions_df.join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.3
