"""Tests that Exchange delivers packed entries and that relays bound the row count at scale."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chartmill.llm.exchange import Exchange, get_senders, unpack

LAYOUT = {"value": np.uint32, "flag": np.bool_}
PARTITIONS_AT_100_TB = 25_000_000


@pytest.mark.parametrize("n_parties", [1, 1000, PARTITIONS_AT_100_TB + 1])
def test_delivers_each_entry_exactly_once_with_sender_id(spark, n_parties):
    rng = np.random.default_rng(0)
    exchange = Exchange.among(n_parties, LAYOUT)
    sent, expected = [], Counter()
    for sender, size in [
        (0, 300),
        (1 % n_parties, 300),
        (n_parties - 1, 50),
        (n_parties // 2, 0),
    ]:
        receivers = rng.integers(-6000, 6000, size) % n_parties
        fields = {"value": rng.integers(9, size=size), "flag": rng.random(size) < 0.5}
        sent.append(exchange.send(sender, receivers, fields))
        expected.update(zip([sender] * size, receivers, *fields.values()))
    delivered = exchange.deliver(
        spark.createDataFrame(pa.concat_tables(sent))
    ).toArrow()
    actual = Counter()
    for row_index, receiver in enumerate(delivered["receiver"].to_pylist()):
        row = delivered.slice(row_index, 1)
        senders = get_senders(row, LAYOUT)
        actual.update(
            zip(senders, [receiver] * len(senders), *unpack(row, LAYOUT).values())
        )
    assert actual == expected


def test_packed_row_count_is_bounded_with_millions_of_partitions():
    receivers = np.random.default_rng(0).integers(PARTITIONS_AT_100_TB, size=700_000)
    fields = {"value": receivers, "flag": receivers > 0}
    rows = Exchange.among(PARTITIONS_AT_100_TB, LAYOUT).send(7, receivers, fields)
    assert len(rows) <= 5000
