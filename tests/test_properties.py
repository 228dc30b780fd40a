"""Properties of the window metrics on generated orders, odd values included."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.operators import metrics

from tests.helpers import events

order_rows = st.lists(
    st.tuples(
        st.integers(-100000, 100000),
        st.sampled_from(["pen", "Pen", "pen ", "ink, blue", 'q"uote', "✨"]),
        st.sampled_from(["office", "Office", " office", "toys"]),
        st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False, allow_infinity=False),
    ),
    min_size=1,
    max_size=40,
)


def build(spark, spec, reverse=False):
    base = datetime(2024, 1, 1)
    rows = [(i, base + timedelta(seconds=s), p, c, "EUROPE", str(a)) for i, (s, p, c, a) in enumerate(spec)]
    return events(spark, rows[::-1] if reverse else rows)


@settings(max_examples=12, deadline=None)
@given(order_rows)
def test_revenue_and_counts_are_conserved(spark, spec):
    got = metrics.window_metrics(build(spark, spec)).collect()
    assert sum(r.revenue_per_window_per_category for r in got) == sum(Decimal(str(a)) for *_, a in spec)
    assert sum(r.order_volume_per_continent for r in got) == len(spec)
    for r in got:
        assert r.window_start.second % 30 == 0 and r.window_start.microsecond == 0


@settings(max_examples=8, deadline=None)
@given(order_rows)
def test_row_order_does_not_matter(spark, spec):
    a = sorted(metrics.window_metrics(build(spark, spec)).collect())
    b = sorted(metrics.window_metrics(build(spark, spec, reverse=True).repartition(3)).collect())
    assert a == b
