"""Tests for the partial histograms that a single task computes for each tree level."""

from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.numerics import histograms
from shelfcast.numerics.histograms import (
    BinnedBlock,
    find_best_splits,
    tally,
    add_sibling_histograms,
)


def random_block(n_rows, bin_ranges, n_bins):
    rng = np.random.default_rng(5)
    binned = np.column_stack(
        [rng.integers(low, high, n_rows, np.uint8) for low, high in bin_ranges]
    )
    return BinnedBlock(
        (42, 0, 0),
        binned,
        binned.sum(axis=1, dtype=float) + rng.integers(-9, 9, n_rows),
        n_bins,
    )


def level_histograms(block, depth, n_bins):
    histograms_by_level, splits_by_level = [], []
    for _ in range(depth):
        histogram = tally([block], 0, splits_by_level, n_bins)
        histograms_by_level.append(
            add_sibling_histograms(
                histogram,
                histograms_by_level[-1][splits_by_level[-1].gain > 0],
                splits_by_level[-1],
            )
            if splits_by_level
            else histogram
        )
        splits_by_level.append(find_best_splits(histograms_by_level[-1]))
    return np.concatenate(histograms_by_level)


def test_feature_grouping_reduces_histogram_updates(monkeypatch):
    block = random_block(20_000, [(0, 32)] * 14, 32)
    add_at = np.add.at
    update_counts = []

    def add_at_spy(array, indices, values):
        update_counts.append(len(indices))
        add_at(array, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", SimpleNamespace(at=add_at_spy))
        histogram = tally([block], 0, [], 32)
    assert histogram[0].imag.sum(axis=1) == pytest.approx([20_000] * 14, rel=0.02)
    assert sum(update_counts) / (20_000 * (1 - 1 / np.e)) == pytest.approx(7, rel=0.02)


@pytest.mark.parametrize("bins", [32, 256])
def test_grouped_and_ungrouped_histograms_match_at_every_level(monkeypatch, bins):
    bin_ranges = [
        (0, bins),
        (0, 2),
        (5, 6),
        (bins - 7, bins),
        (3, 15),
        (0, 32),
        (1, 30),
    ]
    grouped = level_histograms(random_block(30_001, bin_ranges, bins), 11, bins)
    monkeypatch.setattr(histograms, "_GROUP_SIZES", (1,))
    assert np.array_equal(
        grouped, level_histograms(random_block(30_001, bin_ranges, bins), 11, bins)
    )
