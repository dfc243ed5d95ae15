"""The array arithmetic that runs inside tasks, against brute force on arbitrary small blocks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from refrange.operators.kernels import count_block, label_block
from tests.support import find_components_bfs, group_by_label

SMALL_INTEGERS = st.integers(-5, 5)
VALUES = st.one_of(SMALL_INTEGERS, st.sampled_from([2**63 - 2, 2**63 - 1]))


def table(rows, **kinds):
    return pa.Table.from_pylist(
        [dict(zip(kinds, row)) for row in rows], pa.schema(kinds.items())
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            SMALL_INTEGERS, SMALL_INTEGERS, SMALL_INTEGERS, st.integers(0, 6), VALUES
        ),
        unique=True,
    ),
    st.lists(
        st.tuples(
            SMALL_INTEGERS,
            SMALL_INTEGERS,
            SMALL_INTEGERS,
            VALUES,
            st.integers(1, 10**12),
        )
    ),
)
def test_a_block_is_counted_exactly(spans, points):
    probes = [
        (x, y, first, first + length, value) for x, y, first, length, value in spans
    ]
    expected = []
    for x, y, first, last, value in probes:
        in_season = [point for point in points if first <= point[2] <= last]
        seen = [
            point
            for point in in_season
            if (point[0] - x) ** 2 + (point[1] - y) ** 2 < 25
        ]
        if seen:
            below = sum(weight for *_, other, weight in seen if other < value)
            expected.append(
                (x, y, first, last, value, sum(weight for *_, weight in seen), below)
            )

    asked = table(
        probes,
        view_x="double",
        view_y="double",
        day_from="int32",
        day_to="int32",
        value="int64",
    )
    held = table(
        points, x="double", y="double", day="int32", value="int64", weight="double"
    )
    assert sorted(
        tuple(row.values()) for row in count_block(asked, held, radius=5).to_pylist()
    ) == sorted(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))),
    st.permutations(range(30)),
)
def test_a_block_is_labelled_by_least_priority(edges, priority):
    rows = [(a, b, priority[a], priority[b]) for a, b in edges]
    batches = table(
        rows, a="int64", b="int64", a_priority="int64", b_priority="int64"
    ).to_batches(max_chunksize=7)
    labels = {
        row["node"]: row["label"]
        for batch in label_block(batches)
        for row in batch.to_pylist()
    }
    components = find_components_bfs({node for edge in edges for node in edge}, edges)
    assert group_by_label(labels.items()) == components
    assert set(labels.values()) == {
        min(members, key=priority.__getitem__) for members in components
    }
