"""Tests for the merge operators using inline test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsync.errors import LoadError
from tabsync.operators import merge
from tests.comparing import assert_rows_equal

KEYS = st.tuples(st.sampled_from(["1", "12", "", "01"]), st.sampled_from(["23", "3"]))
VALUES = st.sampled_from([None, "", "x", "y"])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(KEYS, VALUES),
    st.lists(st.tuples(KEYS | st.just((None, "3")), VALUES | st.just("\0"))),
)
def test_merge_matches_sequential_upserts_and_is_idempotent(frame, existing, incoming):
    expected = {key: (value, "kept") for key, value in existing.items()}
    rejected = 0
    for key, value in incoming:
        if None in key or value == "\0":
            rejected += 1
        else:
            expected[key] = (value, "kept" if key in existing else None)
    keys = ["a", "b"]
    target_df = frame(
        "a STRING, b STRING, value STRING, extra STRING",
        [(*key, v, "kept") for key, v in existing.items()],
    )
    batch_df = frame(
        "a STRING, b STRING, value STRING, n INT",
        [(*key, v, n) for n, (key, v) in enumerate(incoming)],
    )
    state_df = merge.compute_final_state(batch_df, keys, "n").drop("n")

    merged_twice_df = merge.sparse_upsert(
        merge.upsert(target_df, state_df, keys), state_df, keys
    )
    assert_rows_equal(
        merged_twice_df, [(*key, *values) for key, values in expected.items()]
    )
    inserted = len(expected) - len(existing)
    counts = merge.compute_load_counts(target_df, batch_df, keys).first()
    assert counts[:4] == (
        len(incoming),
        inserted,
        len(incoming) - inserted - rejected,
        rejected,
    )


def test_upsert_does_not_overwrite_newer_rows_with_late_data(frame):
    target_df = frame(
        "id STRING, version INT", [("newer", 5), ("older", 1), ("unversioned", None)]
    )
    batch_df = frame(
        "id STRING, version INT",
        [("newer", 3), ("older", 3), ("unversioned", 3), ("new", 3)],
    )
    assert_rows_equal(
        merge.upsert(
            target_df, batch_df, ["id"], action_as="action", newer_by="version"
        ),
        [
            ("newer", 5, "kept"),
            ("older", 3, "updated"),
            ("unversioned", 3, "updated"),
            ("new", 3, "inserted"),
        ],
    )


def test_casts_all_types_to_string_independent_of_time_zone(spark):
    typed_df = spark.sql("""
        SELECT 0.00000001BD AS Tiny, timestamp_micros(1741487400500000) AS instant, x'00ff' AS bytes,
               TIMESTAMP_NTZ '2025-03-09 02:30:00' AS skipped, array(1, NULL) AS list, int(NULL) AS nothing
    """)
    assert merge.cast_columns_to_string(typed_df).first().asDict() == {
        "tiny": "0.00000001",
        "instant": "2025-03-09 02:30:00.5",
        "bytes": "\\x00ff",
        "skipped": "2025-03-09 02:30:00",
        "list": "[1,null]",
        "nothing": None,
    }


def test_rejects_unknown_and_ambiguous_columns(frame):
    narrow_df = frame("id STRING", [])
    wide_df = frame("id STRING, name STRING", [])
    with pytest.raises(LoadError, match="the source has no column 'code'"):
        merge.compute_final_state(narrow_df, ["code"], "id")
    with pytest.raises(LoadError, match="the target has no column 'name'"):
        merge.upsert(narrow_df, wide_df, ["id"])
    with pytest.raises(LoadError, match="differ only in case"):
        merge.cast_columns_to_string(wide_df.toDF("id", "ID"))
