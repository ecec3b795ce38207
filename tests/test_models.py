"""Tests for model labels (against a brute-force reference), held-out accuracy and label leakage."""

import functools
import json
import math
import statistics
from pathlib import Path
from unittest.mock import ANY, patch

import pytest

from linkloom.models import business_flag, hourly_rate
from linkloom.queries.models import flag_model, rate_model, same_advertiser_model
from tests import brute_force
from tests.brute_force import ParsedArchive, area_under_roc
from tests.support import (
    crawl_line,
    crawl_row,
    extraction_row,
    finished_stages,
    read_archive,
    write_archive,
)

ARCHIVES = ["medium_archive", "odd_archive"]


@pytest.fixture(scope="module")
def run(spark):
    """Return a runner that trains each model once per archive and keys its rows by first column."""

    @functools.cache
    def run_model(model, archive):
        rows = model(spark, archive).collect()
        assert len({row[0] for row in rows}) == len(rows)
        return {row[0]: row for row in rows}

    return run_model


def column_by_key(rows, column):
    return {key: row[column] for key, row in rows.items()}


def without_held_out_lines(archive, kind, output_dir):
    """Copy the archive, dropping extraction lines of `kind` that belong only to held-out ads."""
    parsed = ParsedArchive.read(archive)

    def is_held_out(row):
        extraction = brute_force.extraction(row[0], row[1], parsed.source_ids)
        ads = (
            []
            if isinstance(extraction, str)
            else [ad for ad in parsed.ad_ids(extraction) if ad]
        )
        return row[0] == kind and ads and all(ad.endswith(("0", "5")) for ad in ads)

    lines = [row for row in parsed.tables["extraction_lines"] if not is_held_out(row)]
    return write_archive(output_dir, **(parsed.tables | {"extraction_lines": lines}))


@pytest.mark.parametrize("archive", ARCHIVES)
def test_flag_model_labels_and_scores_every_ad(run, request, archive):
    archive_dir = request.getfixturevalue(archive)
    labels = {}
    for ad, items in ParsedArchive.read(archive_dir).by_ad().items():
        net_votes = sum(
            {"1": 1, "0": -1}.get(item.payload, 0)
            for item in items
            if item.kind == "flag"
        )
        labels[ad] = int(net_votes > 0) if net_votes else None
    rows = run(flag_model, archive_dir)
    assert column_by_key(rows, "label") == labels
    assert column_by_key(rows, "held_out") == {
        ad: ad.endswith(("0", "5")) for ad in labels
    }
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_flag_model_meets_held_out_auc_threshold_and_reports_metrics(
    spark, run, medium_archive
):
    rows = run(flag_model, medium_archive).values()
    labels_and_scores = [
        (row.label, row.score) for row in rows if row.held_out and row.label is not None
    ]
    auc = area_under_roc(labels_and_scores)
    assert auc >= 0.78
    reports = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        "flag-model-*/quality.json"
    )
    expected = {
        "held_out_rows": len(labels_and_scores),
        "area_under_roc": pytest.approx(auc, abs=0.005),
    }
    expected |= {"converged": True, "solver_steps": ANY}
    assert expected in [json.loads(report.read_text()) for report in reports]


def test_held_out_flags_do_not_leak_into_scores(run, medium_archive, tmp_path):
    masked = run(flag_model, without_held_out_lines(medium_archive, "flag", tmp_path))
    baseline = run(flag_model, medium_archive)
    assert column_by_key(masked, "label") != column_by_key(baseline, "label")
    assert column_by_key(masked, "score") == pytest.approx(
        column_by_key(baseline, "score"), abs=1e-9
    )


@pytest.mark.parametrize("archive", ARCHIVES)
def test_rate_model_returns_median_and_prediction_for_every_ad(run, request, archive):
    archive_dir = request.getfixturevalue(archive)
    medians = {}
    for ad, items in ParsedArchive.read(archive_dir).by_ad().items():
        rates = [item.hourly for item in items if item.hourly]
        medians[ad] = statistics.median(rates) if rates else None
    rows = run(rate_model, archive_dir)
    assert column_by_key(rows, "hourly") == medians
    assert all(0 < row.predicted < math.inf for row in rows.values())


def test_rate_model_beats_median_baseline_on_held_out_ads(run, medium_archive):
    labeled = [row for row in run(rate_model, medium_archive).values() if row.hourly]
    median = statistics.median(row.hourly for row in labeled if not row.held_out)
    held_out = [row for row in labeled if row.held_out]
    error = sum(abs(math.log(row.predicted / row.hourly)) for row in held_out)
    assert error <= 0.65 * sum(abs(math.log(median / row.hourly)) for row in held_out)


def test_held_out_rates_do_not_leak_into_predictions(run, medium_archive, tmp_path):
    masked = run(rate_model, without_held_out_lines(medium_archive, "rate", tmp_path))
    baseline = run(rate_model, medium_archive)
    assert column_by_key(masked, "hourly") != column_by_key(baseline, "hourly")
    assert column_by_key(masked, "predicted") == pytest.approx(
        column_by_key(baseline, "predicted"), rel=1e-9
    )


@pytest.mark.parametrize("archive", ARCHIVES)
def test_pair_model_preserves_labels_and_scores_every_pair(run, request, archive):
    archive_dir = request.getfixturevalue(archive)
    labels = {
        pair_id: label
        for pair_id, _, _, label in read_archive(archive_dir)["pair_reviews"]
    }
    rows = run(same_advertiser_model, archive_dir)
    assert column_by_key(rows, "same_advertiser") == labels
    assert column_by_key(rows, "held_out") == {
        pair_id: pair_id % 5 == 0 for pair_id in labels
    }
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_pair_model_meets_held_out_auc_threshold(run, medium_archive):
    rows = [
        row
        for row in run(same_advertiser_model, medium_archive).values()
        if row.held_out
    ]
    labels_and_scores = [
        (row.same_advertiser, row.score)
        for row in rows
        if row.same_advertiser is not None
    ]
    assert area_under_roc(labels_and_scores) >= 0.83


def test_pair_scores_ignore_page_order_and_held_out_labels(
    run, medium_archive, tmp_path
):
    tables = read_archive(medium_archive)
    tables["pair_reviews"] = [
        (pair_id, page_b, page_a, label if pair_id % 5 else not label)
        for pair_id, page_a, page_b, label in tables["pair_reviews"]
    ]
    perturbed = column_by_key(
        run(same_advertiser_model, write_archive(tmp_path, **tables)), "score"
    )
    baseline = column_by_key(run(same_advertiser_model, medium_archive), "score")
    assert perturbed == pytest.approx(baseline, abs=1e-9)


@pytest.mark.parametrize(
    "model, kind, line",
    [
        (flag_model, "flag", "alpha:1\t1"),
        (rate_model, "rate", "aux\talpha:1\t90,1 HOUR"),
    ],
)
def test_label_join_shuffles_records_once(
    spark, large_data_paths, tmp_path, model, kind, line
):
    # Use many synthetic pages for only two ads, so no shuffle of aggregates has as many rows.
    pages = [
        crawl_line(1, 1 + n % 2, 901 + n % 2, body="some words") for n in range(333)
    ]
    archive = write_archive(
        tmp_path,
        extraction_lines=[extraction_row(line, kind)],
        crawl_lines=map(crawl_row, pages),
        source_registry=[(1, "alpha")],
    )
    module = business_flag if model is flag_model else hourly_rate
    original_train = module._train
    shuffle_write_counts = []

    def train_with_metrics(*args):
        with finished_stages(spark) as stages:
            fit = original_train(*args)
        shuffle_write_counts.extend(stage.shuffleWriteRecords() for stage in stages)
        return fit

    with patch.object(module, "_train", train_with_metrics):
        assert model(spark, archive).count() == 2
    assert shuffle_write_counts.count(len(pages)) == 1
