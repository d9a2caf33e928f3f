"""Tests for URL filtering, using synthetic URLs and pages."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fleetwake.llm.boosting import fit_boosted_trees
from fleetwake.llm.urls import (
    apply_rules,
    entropy,
    classify_urls,
    label_by_content,
    train_url_model,
    sample_training_pages,
    cross_validate_by_host,
)
from tests.llm.support import pages, generate_text
from tests.support import collect_sorted_rows


def address(number: int) -> tuple[int, str, str]:
    """Generate a labelled URL. Blocked URLs have a random-looking host, or the .top TLD and many query parameters."""
    rng = random.Random(number)
    has_random_host = rng.random() < 0.2
    tld = rng.choice(["com", "org", "top"])
    n_params = rng.choice([0, 1, 5])
    host = f"{rng.getrandbits(64):x}" if has_random_host else generate_text(number, 1)
    url = (
        f"https://{host}.{tld}/{generate_text(-number, 2).replace(' ', '/')}?"
        + "&".join(["a=b"] * n_params)
    )
    return (
        number,
        url,
        "block" if has_random_host or (tld, n_params) == ("top", 5) else "allow",
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = {
        "com/": "allow",
        "Example.com/en/": "block",
        "www.example.com/en/": "allow",
        "a.org": "block",
    }
    cases = {
        "http://x.example.com/en/1": "Example.com/en/",
        "http://a.WWW.example.com/en/": "www.example.com/en/",
        "http://myexample.com/en/": "com/",
        "http://a.org?x": "a.org",
        **dict.fromkeys(
            ["http://example.com", "http://telecom/", "example.com/en/", ""]
        ),
    }
    assert (
        dict(
            apply_rules(pages(spark, enumerate(cases)), rules)
            .select("url", "rule")
            .collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_rules(pages(spark, []), {"com/": "maybe"})


def test_rule_length_ties_prefer_longer_host(spark):
    for rules in (
        {"org/en/": "block", "ab.org/": "allow"},
        {"ab.org/": "allow", "org/en/": "block"},
    ):
        assert collect_sorted_rows(
            apply_rules(pages(spark, [(1, "http://ab.org/en/")]), rules).select("rule")
        ) == [("ab.org/",)]


def test_pages_are_labelled_by_visible_text(spark):
    hidden_markup = "<script>if (a<b) {$$$}</script><STYLE>p{}</STYLE><!-- ### -->" * 50
    cases = [
        (f"{hidden_markup}<p class='x'>{generate_text(1, 100)}&nbsp;</p>", "allow"),
        (generate_text(2, 100_000), "allow"),
        ("架空の港町で毎朝灯台に登る猫" * 20, "allow"),
        (f"<p>{generate_text(1, 5)}</p><script>{generate_text(1, 100)}", "block"),
        (generate_text(1, 100).replace(" ", "$$$ "), "block"),
        (generate_text(1, 100).upper(), "block"),
        ("buy this now " * 100, "block"),
        ("", "block"),
        (None, None),
    ]
    labels = label_by_content(
        pages(spark, [(None, str(n), html) for n, (html, _) in enumerate(cases)], True)
    )
    assert collect_sorted_rows(labels) == [
        (str(n), verdict) for n, (_, verdict) in enumerate(cases)
    ]


def test_model_trained_on_content_labels_beats_majority_baseline_on_unseen_hosts(spark):
    page_rows = [
        (n, url, generate_text(n, 60) if verdict == "allow" else "$$$")
        for n, url, verdict in map(address, range(2000))
    ]
    metrics = cross_validate_by_host(
        label_by_content(pages(spark, page_rows)), folds=2, trees=3
    ).first()
    assert metrics.urls == 2000 and metrics.majority_accuracy < 0.75
    assert min(metrics.precision, metrics.recall, metrics.accuracy) >= 0.95


def test_training_sample_produces_same_model_as_full_input(spark):
    labelled = pages(spark, [*map(address, range(200))] * 2).withColumnRenamed(
        "html", "verdict"
    )
    sampled = sample_training_pages(labelled, 60)
    sample_model, full_model = (
        train_url_model(df, 60, trees=0) for df in (sampled, labelled)
    )
    assert (
        sampled.count() == 120
        and sample_model.trees == full_model.trees
        and collect_sorted_rows(sample_model.statistics)
        == collect_sorted_rows(full_model.statistics)
    )


def test_url_with_conflicting_labels_counts_once_as_blocked(spark):
    rows = [
        (n, f"http://a.org/{n}", verdict)
        for n in range(30)
        for verdict in ("allow", "block", "allow")
    ]
    labelled = pages(spark, rows).withColumnRenamed("html", "verdict")
    mixed_model, blocked_model = (
        train_url_model(df, trees=0)
        for df in (labelled, labelled.filter("verdict = 'block'"))
    )
    assert mixed_model.trees == blocked_model.trees and collect_sorted_rows(
        mixed_model.statistics
    ) == collect_sorted_rows(blocked_model.statistics)


def test_classifies_unseen_urls_by_lexical_features_without_python_udfs(spark, capsys):
    labelled = pages(spark, map(address, range(1500))).withColumnRenamed(
        "html", "verdict"
    )
    unseen = [address(page_id) for page_id in range(2000, 2500)]
    predictions = classify_urls(
        apply_rules(pages(spark, unseen, True), {}),
        train_url_model(labelled, 1200, trees=4),
    )
    correct = set(collect_sorted_rows(predictions.select("page_id", "verdict"))) & {
        (page_id, verdict) for page_id, _, verdict in unseen
    }
    assert len(correct) >= 0.98 * len(unseen)
    predictions.explain()
    assert "Python" not in capsys.readouterr().out


def test_model_without_labels_allows_all_urls_and_preserves_edge_case_rows(spark):
    unlabelled = apply_rules(
        pages(
            spark,
            [(None, None), (1, "x://" + "é1/" * 30_000), (1, "://"), (1, "://")],
            True,
        ),
        {},
    )
    predictions = classify_urls(unlabelled, train_url_model(unlabelled)).select(
        "page_id", "verdict", "block_score"
    )
    assert collect_sorted_rows(predictions) == [
        (None, "allow", 0.5),
        *[(1, "allow", 0.5)] * 3,
    ]


def test_decision_stump_matches_hand_computed_newton_step(spark):
    examples = spark.createDataFrame(
        [(1.0, False)] * 4 + [(2.0, True)] * 3 + [(None, True)], "x double, y boolean"
    )
    (stump,) = fit_boosted_trees(
        examples, ["x"], "y", trees=1, depth=1, learning_rate=1
    ).trees
    assert (stump.splits, stump.values) == ({1: ("x", 1.0)}, {2: -1.0, 3: 1.0})


def test_boosted_trees_match_reference_and_ties_prefer_first_feature(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 5, (400, 3)).astype(float)
    y = rng.random(400) < 1 / (1 + np.exp(2 - x[:, 0] * (x[:, 1] > 1) - (x[:, 2] == 3)))

    def fit_predict_tree(
        mask: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        def leaf_score(subset: np.ndarray) -> float:
            return residuals[subset].sum() ** 2 / (hessians[subset].sum() + 1)

        left_masks = [
            mask & (column <= threshold)
            for column in x.T
            for threshold in np.unique(column[mask])[:-1]
        ] * (depth > 0)
        left = max(
            left_masks,
            key=lambda candidate: leaf_score(candidate) + leaf_score(mask & ~candidate),
            default=None,
        )
        if (
            left is None
            or leaf_score(left) + leaf_score(mask & ~left) - leaf_score(mask) <= 1e-3
        ):
            return mask * residuals[mask].sum() / (hessians[mask].sum() + 1)
        return fit_predict_tree(
            left, residuals, hessians, depth - 1
        ) + fit_predict_tree(mask & ~left, residuals, hessians, depth - 1)

    logits = np.full(400, np.log((y.sum() + 1) / ((~y).sum() + 1)))
    for _ in range(3):
        probs = 1 / (1 + np.exp(-logits))
        logits += 0.5 * fit_predict_tree(
            np.full(400, True), y - probs, probs * (1 - probs), depth=3
        )

    rows = [
        (n, *features, features[0], label)
        for n, (features, label) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    examples = spark.createDataFrame(
        rows, "n int, a double, b double, c double, twin double, y boolean"
    )
    model = fit_boosted_trees(examples, ["a", "b", "c", "twin"], "y", trees=3)
    scores = [
        score
        for _, score in collect_sorted_rows(examples.select("n", model.probability()))
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-logits)))
    assert {feature for tree in model.trees for feature, _ in tree.splits.values()} == {
        "a",
        "b",
        "c",
    }


def test_entropy_in_bits_per_character(spark):
    actual = (
        spark.range(1)
        .select([entropy(lit(text)) for text in ("", "aaa", "a.🚋*", "aabc")])
        .first()
    )
    assert list(actual) == pytest.approx([0, 0, 2, 1.5])
