"""Burst detection runs in small tasks without shuffling every one-hour window of every card."""

from datetime import timedelta
from decimal import Decimal

from cardlens.streaming.bursts import QUARTER_HOUR, compute_burst_changes
from tests.support import at, create_df, shuffled_rows, tuples

QUARTER_HOUR_SCHEMA = "card_id bigint, quarter timestamp_ntz, n_tx bigint, net_amount decimal(28,2), is_new boolean"


def test_partitions_scale_with_input_and_bursts_can_span_midnight(spark, as_if_large):
    baseline_rows = [
        (1, at("2019-01-01 12:00") + timedelta(days=day), 1, Decimal(1), True)
        for day in range(200)
    ]
    burst_rows = [
        (1, at("2019-03-09 23:45"), 3, Decimal(3), False),
        (1, at("2019-03-10 00:00"), 2, Decimal(4), True),
    ]
    bursts = compute_burst_changes(
        create_df(spark, QUARTER_HOUR_SCHEMA, baseline_rows + burst_rows), 5
    )
    with shuffled_rows(spark) as shuffle_counts:
        assert tuples(bursts) == [
            (1, at("2019-03-09 23:15") + offset * QUARTER_HOUR, 5, 7)
            for offset in range(3)
        ]
    assert sum(shuffle_counts) < 210 and bursts.rdd.getNumPartitions() >= 10
