"""All-to-all exchange of array entries between numbered partitions, as rows of packed arrays.

With few partitions, each sends one row directly to every other. With millions, as in a multi-TB
corpus, each row would hold a single entry and cost ten times that entry's size. The n partitions
are then split into groups of sqrt(n), and all traffic from one group to another goes through a
*relay*. There are n relays, each with the same load as a partition, and no partition or relay sends
or receives more than sqrt(n) rows.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.arrays import Texts, binary_array, run_start_mask

# Up to this many partitions, a shard's hashes pack into arrays of at least 20 entries without relays.
MAX_DIRECT_PARTIES = 2**15

# Equal-length arrays keyed by field name, and the NumPy dtype of each field.
FieldArrays = dict[str, np.ndarray]
Layout = dict[str, type]

# Relayed rows identify a group by its first partition. `member` is each entry's offset in the group.
_MEMBER_LAYOUT: Layout = {"member": np.uint16}


@dataclass(frozen=True)
class Exchange:
    """Routes entries with a given `layout` between partitions numbered from 0."""

    layout: Layout
    group_size: int

    @classmethod
    def among(cls, n_partitions: int, layout: Layout) -> "Exchange":
        """Create an exchange for `n_partitions`. Relays do not change which entries are delivered."""
        return cls(
            layout,
            1 if n_partitions <= MAX_DIRECT_PARTIES else isqrt(n_partitions - 1) + 1,
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the packed rows."""
        array_fields = [f"{name} binary" for name in self._packed_layout]
        return ", ".join(["sender long", "receiver long", *array_fields])

    def send(self, sender: int, receivers: np.ndarray, fields: FieldArrays) -> pa.Table:
        """Pack one sender's entries into one row per receiver, or per receiver group if relayed."""
        if self.group_size > 1:
            members = receivers % self.group_size
            receivers = receivers - members
            fields = {**fields, "member": members}
        return self._pack(sender, receivers, fields)

    def deliver(self, sent: DataFrame) -> DataFrame:
        """Route rows from `send` to their final `receiver`. Read them with `unpack` and `get_senders`."""
        if self.group_size == 1:
            return sent

        def relay(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
            first_sender, first_receiver = (part.as_py() for part in key)
            fields = unpack(packed, self._packed_layout)
            receivers = first_receiver + fields["member"].astype(np.int64)
            fields["member"] = _expand_senders(packed, self.layout) - first_sender
            return self._pack(first_sender, receivers, fields)

        grouped = sent.withColumn(
            "group", F.col("sender") - F.col("sender") % self.group_size
        )
        return grouped.groupBy("group", "receiver").applyInArrow(relay, self.schema)

    @property
    def _packed_layout(self) -> Layout:
        return {**self.layout, **_MEMBER_LAYOUT} if self.group_size > 1 else self.layout

    def _pack(
        self, sender: int, receivers: np.ndarray, fields: FieldArrays
    ) -> pa.Table:
        order = np.argsort(receivers, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(receivers[order]))
        offsets = np.append(run_starts, len(order))
        arrays = {
            name: binary_array(fields[name][order].astype(dtype), offsets).cast(
                pa.binary()
            )
            for name, dtype in self._packed_layout.items()
        }
        unique_receivers = receivers[order[run_starts]].astype(np.int64)
        return pa.table(
            {
                "sender": np.full(len(run_starts), sender),
                "receiver": unique_receivers,
                **arrays,
            }
        )


def unpack(packed: pa.Table, layout: Layout) -> FieldArrays:
    """Unpack the rows into one array per field, concatenated in row order."""
    return {
        name: Texts.of(packed[name]).data.view(dtype) for name, dtype in layout.items()
    }


def get_senders(delivered: pa.Table, layout: Layout) -> np.ndarray:
    """Return the original sender of each entry, in the same order as `unpack`."""
    base_senders = _expand_senders(delivered, layout)
    if "member" in delivered.column_names:
        return base_senders + unpack(delivered, _MEMBER_LAYOUT)["member"]
    return base_senders


def _expand_senders(packed: pa.Table, layout: Layout) -> np.ndarray:
    name, dtype = next(iter(layout.items()))
    entry_counts = np.diff(Texts.of(packed[name]).offsets) // np.dtype(dtype).itemsize
    return np.repeat(packed["sender"].to_numpy(), entry_counts)
