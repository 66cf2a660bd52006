"""The batch-folder layout with the feeds' own text formats reads back exactly.

The landing tables are written out as one folder per batch - CSV with a header,
headerless CSV parts, JSON lines (nested for drivers) and whole-file JSON arrays -
then read through ``Landing(layout="batches")`` and as raw catalog tables.
"""

from __future__ import annotations

import json
import os

import pytest

from pitwall.plans.processed import Processed
from pitwall.sources.landing import Landing, export_batches
from pitwall.sources.schemas import FEEDS
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def layouts(spark, data_dir, tmp_path_factory):
    tables = Landing(spark, f"{data_dir}/sf0.001")
    root = str(tmp_path_factory.mktemp("landing"))
    return tables, export_batches(tables, root, rows_per_document=300)


@pytest.mark.parametrize("name", sorted(FEEDS))
def test_feed_reads_back_from_its_text_format(layouts, name):
    tables, folders = layouts
    assert folders.batches(name) == tables.batches(name)
    assert rows_of(folders.feed(name)) == rows_of(tables.feed(name))


def test_processed_layer_is_the_same_from_either_layout(layouts):
    tables, folders = layouts
    a, b = Processed(tables), Processed(folders)
    for name, feed in FEEDS.items():
        left = a.dimension(name) if feed.kind == "dimension" else a.fact(name)
        right = b.dimension(name) if feed.kind == "dimension" else b.fact(name)
        assert rows_of(left) == rows_of(right), name
