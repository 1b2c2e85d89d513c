"""The junk and toxic content in these documents is synthetic test data."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hoofprint.llm.documents import read_table
from hoofprint.llm.quality import (
    DEFECT_CONDITIONS,
    URL_HOST,
    URL_PATH,
    drop_low_quality,
    quality_report,
)
from hoofprint.llm.site_priors import with_site_rates
from hoofprint.llm.text_classifier import (
    TextClassifier,
    Weights,
    train_classifier,
    with_log_odds,
)
from hoofprint.llm.words import PUNCTUATION_CHARS, WordHasher
from tests.llm.corpora import (
    assert_documents_intact,
    count_values,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def example(doc_id: int) -> tuple[str, int, int]:
    """Return a synthetic text with its quality and toxicity labels."""
    text = generate_text(doc_id, 40 + doc_id % 170)
    if doc_id % 7 == 0:
        return (
            [
                text.upper().replace(" ", "!! "),
                text.replace(" ", " | "),
                text[:20] * 30,
            ][doc_id % 3],
            0,
            0,
        )
    if doc_id % 7 == 1:
        return f"{text} You {['grubwit', 'snarkle'][doc_id % 2]}.", 1, 1
    return text, 1, 0


def test_classifier_generalises_to_unlabelled_documents(spark):
    rows = [
        (doc_id, example(doc_id)[0], f"s{doc_id % 5}", "en") for doc_id in range(700)
    ]
    rows += [
        rows[500],
        (None, generate_text(1, 90), None, None),
        (800, None),
        (801, "", "", ""),
        (802, generate_text(2, 200_000)),
    ]
    labels = [(doc_id, *example(doc_id)[1:]) for doc_id in range(400)]
    labels += [labels[3], (4, None, None), (None, 0, 1), (9999, 0, 1)]
    docs = documents(spark, rows)
    classifier = train_classifier(
        docs,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        DEFECT_CONDITIONS,
        max_labelled=350,
    )

    report = count_values(quality_report(docs, classifier), "doc_id", "keep")
    assert (
        report.total() == len(rows)
        and report[500, True] == 2
        and report[None, True] == report[802, True] == 1
    )
    assert report[800, True] == report[801, True]
    assert all(
        report[doc_id, example(doc_id)[1:] == (1, 0)] for doc_id in range(400, 700)
    )

    filtered_df = drop_low_quality(docs, classifier)
    assert count_values(filtered_df, "doc_id") == {
        (doc_id,): count for (doc_id, keep), count in report.items() if keep
    }
    assert_documents_intact(filtered_df, docs)


def plain_shape(text: str) -> list[float]:
    words = re.findall(r"[^\W_]+", text.lower())
    terminated_text = text + "\n"
    char_predicates = (
        str.isupper,
        str.isdigit,
        " ".__eq__,
        "\n".__eq__,
        PUNCTUATION_CHARS.__contains__,
        "!|".__contains__,
    )
    word_count = max(len(words), 1)
    bigrams = list(pairwise(words))
    return [
        *(
            sum(map(predicate, terminated_text)) / len(terminated_text)
            for predicate in char_predicates
        ),
        math.log1p(len(words)),
        (len(words) + 1) ** -0.5,
        math.log1p(sum(map(len, words)) / word_count),
        sum(len(word) <= 3 for word in words) / word_count,
        (len(words) - len(set(words))) / word_count,
        (len(bigrams) - len(set(bigrams))) / word_count,
        (max(Counter(words).values(), default=1) - 1) / word_count,
    ]


def reference_site_rates(
    values: np.ndarray, hosts: np.ndarray, paths: np.ndarray
) -> np.ndarray:
    """Estimate variance components by the method of moments, then return each row's leave-one-out site rate."""
    levels = [
        hosts[:, None] == hosts,
        (hosts[:, None] == hosts) & (paths[:, None] == paths),
        np.eye(len(values)),
    ]
    projections = [
        same_group / same_group.sum(axis=1)
        for same_group in (np.ones_like(levels[2]), *levels)
    ]
    quadratic_forms = [finer - coarser for coarser, finer in pairwise(projections)]
    expectations = [
        [np.trace(form @ level) for level in levels] for form in quadratic_forms
    ]
    variances = np.linalg.solve(
        expectations, [values @ form @ values for form in quadratic_forms]
    )
    assert variances.min() > 0 and variances[2] > 0.01
    precision = np.linalg.inv(
        sum(variance * level for variance, level in zip(variances, levels))
    )
    return values - precision @ (values - values.mean()) / precision.diagonal()


def test_quality_report_matches_reference_end_to_end(spark):
    def logit(rate):
        return np.log(rate / (1 - rate))

    rng, rows = random.Random(8), []
    for doc_id in range(280):
        text, quality, toxic = example(doc_id)
        site = rng.choice([0, 1] if toxic else range(18) if quality else [3, 4])
        rows.append((doc_id, text, *map(str, divmod(site, 3))))
    labels = [(doc_id, *example(doc_id)[1:]) for doc_id in range(140)]
    docs = documents(spark, rows)
    classifier = train_classifier(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), DEFECT_CONDITIONS
    )
    report = quality_report(docs, classifier).orderBy("doc_id").toPandas()

    _, texts, hosts, paths = map(np.array, zip(*rows))
    word_sets, cues = [
        set(re.findall(r"[^\W_]+", text.lower())) for text in texts
    ], set()
    for defect_labels in (
        [not quality for _, quality, _ in labels],
        [toxic for *_, toxic in labels],
    ):
        neg_counts, pos_counts = (
            Counter(
                word
                for words, label in zip(word_sets, defect_labels)
                if label == target
                for word in words
            )
            for target in (0, 1)
        )
        cues |= {
            word
            for word, count in pos_counts.items()
            if count >= max(4, 3 * neg_counts[word])
        }
    cues = sorted(
        cues, key=lambda word, hasher=WordHasher(): hasher(pa.array([word])).hashes[0]
    )
    assert len(cues) == len(classifier.cues)

    keep = True
    cue_features = np.array([[cue in words for cue in cues] for words in word_sets])
    for defect, weights in classifier.faults.items():
        log_odds = (
            weights.intercept
            + np.array(list(map(plain_shape, texts))) @ weights.shape
            + cue_features @ weights.cues
        )
        text_probs = 1 / (1 + np.exp(-log_odds))
        log_odds += logit(
            reference_site_rates(text_probs, hosts, paths).clip(0.001, 0.999)
        ) - logit(text_probs.mean())
        assert report[f"{defect}_probability"].to_numpy() == pytest.approx(
            1 / (1 + np.exp(-log_odds))
        )
        keep &= log_odds <= 0
    assert report["keep"].tolist() == keep.tolist()


def test_all_cue_words_are_selected_and_join_scoring_matches_broadcast(spark):
    # Each of the 6,000 words appears in four toxic examples. Tied label votes resolve to toxic.
    toxic_texts = [
        " ".join(f"slur{word}" for word in range(start, 6000, 30))
        for start in range(30)
    ]
    texts = toxic_texts * 4 + [
        " ".join(f"kind{n}x{word}" for word in range(200)) for n in range(120)
    ]
    labels = [(n, 1, toxic) for n in range(len(texts)) for toxic in {0, int(n < 120)}]
    docs = documents(spark, enumerate(texts))
    classifier = train_classifier(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), DEFECT_CONDITIONS
    )
    assert len(classifier.cues) == len(classifier.faults["toxic"].cues) == 6000

    weights = Weights(-1.0, classifier.faults["toxic"].shape, np.arange(6000) / 1e6)
    reweighted = TextClassifier(classifier.cues, classifier.faults | {"toxic": weights})
    broadcast_rows, joined_rows = (
        sorted(
            with_log_odds(
                docs.select("doc_id", "text"), reweighted, threshold
            ).collect()
        )
        for threshold in (6000, 9)
    )
    assert [tuple(row) for row in joined_rows] == [
        (row.doc_id, None, pytest.approx(row.toxic)) for row in broadcast_rows
    ]


def test_single_class_labels_keep_all_documents(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    classifier = train_classifier(
        docs, spark.createDataFrame([(1, 0, None)], LABEL_SCHEMA), DEFECT_CONDITIONS
    )
    assert count_values(
        quality_report(docs, classifier), "keep", "junk_probability"
    ) == {(True, None): 2}


def test_site_prior_decides_borderline_pages(spark):
    uppercase_weights = Weights(-3.0, np.array([12.0] + [0.0] * 12), np.empty(0))
    classifier = TextClassifier(
        pd.Index([], dtype="int64"), {"junk": uppercase_weights}
    )
    sites = {
        "good.example/news": "fine",
        "good.example/ads": "BUYNOW",
        "bad.example/a": "BUYNOW",
    }
    sites |= {f"other{i}.example/x": "fine" for i in range(3)}
    rows = [
        (0, text, f"https://{site}/{i}")
        for site, text in sites.items()
        for i in range(80)
    ]
    rows += [
        (n, "Abc", f"http://{site}/new") for n, site in enumerate(list(sites)[:3], 1)
    ] + [(4, "fine", "::")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, url string")
    report = (
        quality_report(docs, classifier, URL_HOST, URL_PATH)
        .where("doc_id > 0")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.junk_by_text for row in report[:3]] == [0.5] * 3
    assert [row.keep for row in report] == [True, False, False, True]


def test_site_rates_match_hierarchical_model_posterior_means(spark):
    rng = random.Random(9)
    rows = []
    for host in range(60):
        host_rate = rng.gauss(0.5, 0.1)
        for path in range(rng.randint(1, 5)):
            path_rate = rng.gauss(host_rate, 0.07)
            rows += [
                (host, path, rng.gauss(path_rate, 0.2))
                for _ in range(rng.choice([1, 2, 20]))
            ]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "n int, host int, path int, p double"
    )
    rates_df, estimates = with_site_rates(df, ["p"], ["n"])
    estimate = estimates["p"]
    actual = dict(rates_df.select("n", "p_site_rate").collect())
    assert tuple(estimate) == pytest.approx((0.5, 0.1**2, 0.07**2, 0.2**2), rel=0.5)

    hosts, paths, values = map(np.array, zip(*rows))
    site_covariance = (hosts[:, None] == hosts) * (
        estimate.hosts + (paths[:, None] == paths) * estimate.paths
    )
    for row in range(0, len(rows), 11):
        others = np.flatnonzero((hosts == hosts[row]) & (np.arange(len(rows)) != row))
        covariance = site_covariance[
            np.ix_(others, others)
        ] + estimate.documents * np.eye(len(others))
        expected = estimate.mean + site_covariance[row, others] @ np.linalg.solve(
            covariance, values[others] - estimate.mean
        )
        assert actual[row] == pytest.approx(expected)


def test_drops_toxic_and_junk_and_keeps_clean_held_out_documents(spark, samples):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = "crc32(string(doc_id)) % 4 = 0"
    report = quality_report(
        docs, train_classifier(docs, labels.where(f"NOT {held_out}"), DEFECT_CONDITIONS)
    )
    kind_expr = (
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'junk' ELSE 'clean' END"
    )
    predictions_df = report.join(labels.where(held_out), "doc_id").selectExpr(
        f"{kind_expr} AS kind", "int(keep) AS keep"
    )
    keep_rates = dict(predictions_df.groupBy("kind").avg("keep").collect())
    assert keep_rates["toxic"] < 0.1
    assert keep_rates["junk"] < 0.03
    assert keep_rates["clean"] > 0.99
