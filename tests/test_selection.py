"""Tests for file pruning with zone maps, key filters and range filters."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom import settings as options
from termloom.sources.files import Folder
from termloom.sources.layout import TableFiles, SortLayout
from termloom.sources.scratch import local_table
from termloom.sources.selection import KeyFilter, RangeFilter
from termloom.sources.zones import Zone, ZoneMap
from tests.support import collect_keys

SPANS = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=5)


@settings(database=None)
@given(values=st.lists(st.integers(0, 30), min_size=1, max_size=40), spans=SPANS)
def test_zone_map_never_prunes_matching_files(values, spans):
    values = sorted(values)
    files = {
        str(offset): values[offset : offset + 4] for offset in range(0, len(values), 4)
    }
    zones = ZoneMap(
        Zone([chunk[0], chunk[-1]], name, len(chunk))
        for name, chunk in reversed(files.items())
    )
    merged = RangeFilter.covering("value", spans).spans
    requested = {value for low, high in spans for value in range(low, high + 1)}
    assert requested == {
        value for low, high in merged for value in range(low, high + 1)
    }
    assert all(left[1] < right[0] for left, right in pairwise(merged))
    assert set(zones.touching(merged).files) == {
        n for n, v in files.items() if requested & set(range(v[0], v[-1] + 1))
    }
    assert zones.rows_within(merged) >= sum(value in requested for value in values)
    for n_rows in range(1, len(values) + 1):
        assert zones.fence_after(n_rows) >= values[n_rows - 1]
        assert zones.fence_after(n_rows, descending=True) <= values[-n_rows]


# Synthetic keys that need quoting or sort differently by UTF-16 code unit than by byte.
EDGE_CASE_KEYS = [
    "",
    "'",
    "\\",
    "${x}",
    "퟿",
    "퟿a",
    "￿",
    "🙂",
    "\U0010ffff",
    "\U0010ffff\U0010ffff!",
]
KEYS = sorted([*EDGE_CASE_KEYS, *(f"key:{n:05d}" for n in range(20_000))])


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("a 100% odd name")
    session.conf.set(options.DOCS_PER_TERM_BUCKET.key, "1000")
    keys_df = local_table(session, zip(KEYS[::-1]), "doc_key string")
    return (
        folder,
        TableFiles.write(
            Folder(session, folder), keys_df, SortLayout("doc_key"), len(KEYS)
        )[0],
    )


@pytest.mark.parametrize("listable", [100_000, 10])
@pytest.mark.parametrize(
    "wanted", [[], ["absent", *EDGE_CASE_KEYS], KEYS[3000:5100] + KEYS[-300:]]
)
def test_key_filter_prunes_unrelated_files(spark, table, wanted, listable):
    session, (folder, files) = spark.newSession(), table
    session.conf.set(options.SEEK_VALUES.key, str(listable))
    session.conf.set(options.PUSHDOWN_TERMS.key, "0")
    result_df = files.read(
        Folder(session, folder),
        KeyFilter.of(local_table(session, zip(wanted), "doc_key string")),
    )
    assert sorted(collect_keys(result_df)) == sorted(set(wanted) & set(KEYS))
    assert len(result_df.inputFiles()) <= 6


@pytest.mark.parametrize("prefix", ["", "key:001", "퟿", "\U0010ffff"])
def test_prefix_filter_returns_all_matching_keys(spark, table, prefix):
    folder, files = table
    prefix_filter = RangeFilter.of_prefixes(
        "doc_key", local_table(spark, [(prefix,)], "prefix string")
    )
    assert set(collect_keys(files.read(Folder(spark, folder), prefix_filter))) >= {
        key for key in KEYS if key.startswith(prefix)
    }
